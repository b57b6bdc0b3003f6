"""Parse raw log bytes into numbered lines with six fields. Decoding and splitting run in the JVM.

Logs have no header and no quoting, and the only line terminators are LF and CRLF.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    get,
    length,
    lit,
    posexplode_outer,
    replace,
    size,
    split,
    when,
)

from tallytrace.functions.parsing import (
    integer,
    parse_log_timestamp,
    null_if_empty,
    evaluate_once,
)
from tallytrace.sources.containers import BLOCK_BYTES, iter_numbered_chunks
from tallytrace.sources.expansion import repartition_chunks, expand_rows
from tallytrace.sources.tables import LOG_SCHEMA
from tallytrace.vocabulary import ENCODING

# Maximum size of a log parsed by a single task. Larger logs are chunked on line boundaries and repartitioned.
WHOLE_FILE_BYTES = 16 << 20

TYPED_LINE_SCHEMA = (
    "path string, line_no int, data_hora timestamp_ntz, log_level string, codigo_urna int,"
    " acao string, mensagem string, codigo_verificacao string"
)


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per non-empty ``line``. Empty lines still count toward ``line_no``.

    Numbering starts at ``first_line_no`` if that column exists, otherwise at 1. Rows with null content
    are retained with a null line, so that records of failed archives are passed downstream.
    """
    first_line_no = col("first_line_no") if "first_line_no" in files.columns else lit(1)
    text = replace(decode("content", ENCODING), lit("\r\n"), lit("\n"))
    return (
        files.select("*", posexplode_outer(split(text, "\n")).alias("line_no", "line"))
        .filter(~col("line").eqNullSafe(""))
        .withColumn("line_no", first_line_no + col("line_no"))
        .drop("content", "first_line_no")
    )


def split_staged_files(
    files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Apply ``split_lines`` to a table with one whole file per ``path``. Only chunks of large files are shuffled."""

    def split_into_chunks(content: bytes) -> Iterator[dict]:
        return iter_numbered_chunks(
            content[start : start + BLOCK_BYTES]
            for start in range(0, len(content), BLOCK_BYTES)
        )

    is_large = length("content") > whole_file_bytes
    passthrough_cols = files.drop("content").columns
    chunks = expand_rows(
        files.filter(is_large),
        passthrough_cols,
        ["content"],
        split_into_chunks,
        "first_line_no int, content binary",
    )
    return split_lines(files.filter(~is_large)).unionByName(
        split_lines(repartition_chunks(chunks, "path", "first_line_no"))
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the ``LOG_SCHEMA`` fields as strings (null if empty or missing) and the line's ``field_count``."""
    fields = {
        name: null_if_empty(get("_fields", index))
        for index, name in enumerate(LOG_SCHEMA.names)
    }
    return (
        lines.withColumn("_fields", evaluate_once(split("line", "\t")))
        .withColumns({**fields, "field_count": size("_fields")})
        .drop("_fields")
    )


def typed_fields() -> list[Column]:
    """Return the six log columns, with the time parsed as a timestamp and the machine code as an integer."""
    parsed = {
        "data_hora": parse_log_timestamp("data_hora"),
        "codigo_urna": integer("codigo_urna"),
    }
    return [parsed.get(name, col(name)).alias(name) for name in LOG_SCHEMA.names]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into its ``typed_fields``, keeping ``path`` and ``line_no``."""
    return split_fields(lines).select("path", "line_no", *typed_fields())


def line_validation_error() -> Column:
    """Return a line's first validation error, or null if it is valid. Requires the typed fields and ``field_count``."""
    return (
        when(col("field_count") != len(LOG_SCHEMA), "field_count")
        .when(col("data_hora").isNull(), "bad_time")
        .when(col("codigo_urna").isNull(), "bad_machine")
        .when(col("mensagem").isNull(), "no_message")
    )
