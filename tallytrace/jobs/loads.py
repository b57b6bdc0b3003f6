"""Split a backlog into consecutive batches."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_by_landing_time(df: DataFrame, loads: int = 2) -> list[DataFrame]:
    """Split rows into batches covering equal ``landed_at`` intervals, earliest first. Each row is in exactly one batch."""
    landed_at = col("landed_at")
    min_time, max_time = df.select(F.min(landed_at), F.max(landed_at)).first()
    if min_time is None:
        return [df]

    def is_within_cutoff(batch_number: int) -> Column:
        return landed_at <= lit(
            (min_time + (max_time - min_time) * batch_number / loads).isoformat()
        ).cast("timestamp_ntz")

    cumulative_filters = [
        lit(False),
        *map(is_within_cutoff, range(1, loads)),
        lit(True),
    ]
    return [
        df.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]
