"""Read registry extracts: semicolon-delimited Latin-1 CSV files with a header and a schema that varies by file.

Spark's CSV reader matches columns by position and cannot read inside archives, so Python unpacks each
extract and splits it into chunks. Spark expressions then parse the chunks into records and fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    decode,
    get,
    inline,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    translate,
    when,
)

from tallytrace.functions.parsing import null_if_empty, evaluate_once
from tallytrace.sources.archives import is_kind, unpack_members
from tallytrace.sources.expansion import repartition_chunks
from tallytrace.sources.files import list_files, read_files_as_members
from tallytrace.vocabulary import ENCODING, MEMBER_SUFFIX_BY_JOB

# Inferred types, ordered from narrowest to widest.
TYPES = ("int", "bigint", "double", "string")

CHUNK_BYTES = 4 << 20

_UPPERCASE_CHARS = "".join(filter(str.isupper, bytes(range(256)).decode(ENCODING)))

# A quote is special only at the start of a field. Line breaks are literal text until the closing quote.
_QUOTED = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED}"|(?!"))[^;\r\n]*+'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:;{_CLOSED_FIELD})*+[\r\n]"
_HEADER = re.compile(rf"[\r\n]*+{_CLOSED_RECORD}".encode())
_WHOLE_RECORDS = re.compile(f"(?:{_CLOSED_RECORD})*+".encode())

# The closing quote and line terminator may be missing at the end of a file.
_FIELD = rf'(?:"{_QUOTED}"?+)?+[^;\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:;{_FIELD})*+"

# Most fields are quoted with no embedded quotes, so the pattern unquotes those while matching.
_NEXT_FIELD = rf';(?:"(?=[^"]*+"(?:;|\z)))?+((?<=")[^"]*+|{_FIELD})'


def unpack_extracts(archives: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Apply ``unpack_members`` to registry archives, splitting large extracts into chunks that repeat the header."""
    return unpack_members(
        archives,
        MEMBER_SUFFIX_BY_JOB["registry"],
        partial(_chunk_at_record_boundaries, piece_bytes),
    )


def list_extracts(spark: SparkSession, directory: str) -> DataFrame:
    return list_files(spark, directory, MEMBER_SUFFIX_BY_JOB["registry"])


def read_extracts_as_members(
    files_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed extracts in the same format that ``unpack_extracts`` returns."""
    return read_files_as_members(
        files_df, partial(_chunk_at_record_boundaries, piece_bytes)
    )


def read_extract_folder(
    spark: SparkSession, directory: str, infer_types: bool = False
) -> DataFrame:
    """Recursively read unpacked extracts into one DataFrame, with lowercased columns in alphabetical order.

    A first pass collects the column names and infers their types.
    """
    members_df = read_extracts_as_members(list_extracts(spark, directory))
    widest_type = max_by(
        "inferred_type", array_position(lit(list(TYPES)), col("inferred_type"))
    )
    column_types = dict(
        sorted(
            infer_column_types(members_df)
            .groupBy(_lower_case(col("column_name")))
            .agg(widest_type)
            .collect()
        )
    )
    records_df, values = _parse_records_with_values(members_df, list(column_types))
    output_cols = (
        value.cast(dtype) if infer_types else value
        for value, dtype in zip(values, column_types.values())
    )
    return records_df.select(*output_cols).toDF(*column_types)


def parse_extracts(members_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse unpacked extracts into one row per record, matching columns by header name.

    Values remain raw strings. Empty fields and columns missing from a file are null.
    """
    records_df, values = _parse_records_with_values(members_df, columns)
    return records_df.select(
        "archive_id",
        "member",
        *(value.alias(name) for value, name in zip(values, columns)),
    )


def infer_column_types(members_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column, and count its files, non-empty values and empty values."""
    deduplicated_header = transform(
        "header", lambda name, i: when(array_position("header", name) == i + 1, name)
    )
    records_df = _parse_records(
        _pieces(members_df).withColumn("header", deduplicated_header)
    )
    cells_df = records_df.select(
        (is_kind("member") & (coalesce("place", lit(0)) == 0)).alias("opens_file"),
        col("fields").isNotNull().alias("is_record"),
        inline(arrays_zip("header", coalesce("fields", array()))).alias(
            "column_name", "field"
        ),
    ).withColumn("value", evaluate_once(_unquote(col("field"))))
    value = null_if_empty("value")
    widest_type_index = coalesce(F.max(_type_index(value)), lit(TYPES.index("string")))
    return (
        cells_df.filter(col("column_name").isNotNull())
        .groupBy("column_name")
        .agg(
            get(lit(list(TYPES)), widest_type_index).alias("inferred_type"),
            count_if("opens_file").alias("files"),
            count(value).alias("filled"),
            count_if(col("is_record") & value.isNull()).alias("empties"),
        )
    )


def _type_index(value: Column) -> Column:
    bigint_value = when(value.rlike(r"\A[+-]?\d+\z"), value).try_cast("bigint")
    return (
        when(bigint_value.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(bigint_value.isNotNull(), TYPES.index("bigint"))
        .when(
            value.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"),
            TYPES.index("double"),
        )
        .when(value.isNotNull(), TYPES.index("string"))
    )


def _pieces(members_df: DataFrame) -> DataFrame:
    """Split each chunk into its ``header`` column names and raw data ``records``."""
    records = regexp_extract_all(decode("content", ENCODING), lit(_RECORD), 0)
    # Repartition an extract's chunks to avoid skew: one state may be larger than all the others.
    repartitioned_df = repartition_chunks(
        members_df.filter(~is_kind("archive")), "archive_id", "member", crc32("content")
    )
    return repartitioned_df.select(
        "archive_id", "member", "kind", evaluate_once(records).alias("records")
    ).withColumns(
        {
            "header": transform(_fields(get("records", 0)), _unquote),
            "records": F.slice("records", 2, size("records")),
        }
    )


def _parse_records(chunks_df: DataFrame) -> DataFrame:
    """Explode records into an index (``place``) and possibly quoted ``fields``, both null if a chunk has no records."""
    records_df = chunks_df.select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    return records_df.withColumn("fields", _fields(col("record"))).drop(
        "records", "record"
    )


def _parse_records_with_values(
    members_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the parsed records and a value expression for each requested column.

    Column indices are resolved once per chunk, and only the requested fields are unquoted.
    """
    chunks_df = _pieces(members_df).withColumn(
        "names", evaluate_once(transform("header", _lower_case))
    )
    indices = transform(
        lit(list(columns)), lambda name: array_position("names", name).cast("int") - 1
    )
    records_df = _parse_records(chunks_df.withColumn("places", indices)).filter(
        col("place").isNotNull()
    )
    row = transform("places", lambda index: _unquote(get("fields", index)))
    return records_df.withColumn("row", row), [
        null_if_empty(get("row", i)) for i in range(len(columns))
    ]


def _lower_case(name: Column) -> Column:
    """Lowercase Latin-1 text, avoiding the seconds of initialization that ``lower`` costs each executor."""
    return translate(name, _UPPERCASE_CHARS, _UPPERCASE_CHARS.lower())


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(";"), record), lit(_NEXT_FIELD))


def _unquote(field: Column) -> Column:
    """Unquote a field returned by ``_fields``, preserving any text after the closing quote."""
    quoted, suffix = (
        regexp_extract(field, f'(?s)"({_QUOTED})"?(.*)', group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _chunk_at_record_boundaries(
    piece_bytes: int, blocks: Iterable[bytes]
) -> Iterator[bytes]:
    buffer, threshold = b"", piece_bytes
    for block in blocks:
        if len(buffer) >= threshold and (header := _HEADER.match(buffer)):
            boundary = _WHOLE_RECORDS.match(buffer, header.end()).end()
            if boundary > header.end():
                yield buffer[:boundary]
                buffer = header[0] + buffer[boundary:]
            # Do not rescan an incomplete record until the buffer has doubled in size.
            threshold = max(piece_bytes, 2 * len(buffer))
        buffer += block
    yield buffer
