"""Column expressions for parsing and formatting archive and member names."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
)

from tallytrace.functions.parsing import parse_log_timestamp
from tallytrace.vocabulary import FOLDER_PATTERN


def parse_folder(archive_name: Column | str) -> Column:
    """Extract the folder, such as ``2024_2t_CE``, from an archive name, or null if absent."""
    return regexp_substr(archive_name, lit(FOLDER_PATTERN))


def parse_year(folder: Column | str) -> Column:
    return substring(folder, 1, 4).cast("int")


def parse_turn(folder: Column | str) -> Column:
    return substring(folder, 6, 1).cast("int")


def parse_state(folder: Column | str) -> Column:
    return substring(folder, 9, 2)


def parse_registry_turn(archive_name: Column | str) -> Column:
    """Extract the turn from a registry archive name, or null if absent."""
    return regexp_substr(archive_name, lit("(?<=_)[0-9](?=t_)")).cast("int")


def parse_issue_time(archive_name: Column | str) -> Column:
    """Parse the ``ddMMyyyyHHmm`` timestamp in a registry archive name, or return null if absent."""
    timestamp_text = regexp_substr(archive_name, lit(r"(?<!\d)\d{12}(?!\d)"))
    return parse_log_timestamp(
        regexp_replace(timestamp_text, "(..)(..)(....)(..)(..)", "$1/$2/$3 $4:$5:00")
    )


def last_segment(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def base_name(path: Column | str) -> Column:
    """Return the file name up to its first dot, without the directory."""
    return substring_index(last_segment(path), ".", 1)


def linked_file_name(href: Column | str) -> Column:
    """Extract the file name from a URL, dropping the directory, query string and fragment."""
    return last_segment(substring_index(substring_index(href, "?", 1), "#", 1))


def package_name(folder: Column | str, number: Column | str) -> Column:
    """The name of a folder's numbered export package, such as ``2024_2t_CE_A0001``."""
    return format_string("%s_A%04d", folder, number)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column's value, like ``str.format``."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name is not None:
            parts.append(values[field_name])
    return concat(*parts)
