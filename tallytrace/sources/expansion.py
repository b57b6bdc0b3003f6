"""Arrow-based flat map for file formats Spark cannot read. This is the only place rows pass through Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 512
_BATCH_BYTES = 16 << 20


def repartition_chunks(chunks: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition text chunks for parallel parsing.

    The partition count is fixed because the text compresses so well that AQE would coalesce it into too few tasks.
    """
    return chunks.repartition(
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def expand_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[str],
    generate_rows: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Emit one row per dict yielded by ``generate_rows(*input_cols)``, with the input row's ``passthrough_cols``.

    Columns of ``schema`` missing from a dict are null. Output is streamed in small Arrow batches,
    so a task never holds the full contents of a large archive in memory.
    """
    df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    generated_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(generated_schema)

    def build_batch(
        passthrough_batch: pa.RecordBatch,
        source_indices: list[int],
        output_rows: list[dict],
    ) -> pa.RecordBatch:
        columns = [column.take(source_indices) for column in passthrough_batch.columns]
        columns += pa.RecordBatch.from_pylist(output_rows, arrow_schema).columns
        return pa.RecordBatch.from_arrays(
            columns, [*passthrough_cols, *arrow_schema.names]
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.select(passthrough_cols)
            source_indices = []
            output_rows = []
            buffered_bytes = 0
            for source_index, values in enumerate(
                zip(*batch.select(input_cols).columns)
            ):
                for row in generate_rows(*(value.as_py() for value in values)):
                    source_indices.append(source_index)
                    output_rows.append(row)
                    buffered_bytes += sum(
                        len(value)
                        for value in row.values()
                        if isinstance(value, (bytes, str))
                    )
                    if (
                        len(output_rows) >= _BATCH_ROWS
                        or buffered_bytes >= _BATCH_BYTES
                    ):
                        yield build_batch(
                            passthrough_batch, source_indices, output_rows
                        )
                        source_indices = []
                        output_rows = []
                        buffered_bytes = 0
            if output_rows:
                yield build_batch(passthrough_batch, source_indices, output_rows)

    return df.mapInArrow(
        expand_batches,
        StructType(
            [*(df.schema[name] for name in passthrough_cols), *generated_schema]
        ),
    )
