"""Measure the cost of a Spark action from its stage metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run the action and sum a metric such as ``shuffleWriteBytes`` or ``resultSize`` across its stages."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList([], False, False, no_quantiles, [])
            .iterator()
        )

    previous_stages = iter_stages_newest_first()
    last_stage_id = (
        previous_stages.next().stageId() if previous_stages.hasNext() else -1
    )
    action()
    total, stages = 0, iter_stages_newest_first()
    while stages.hasNext() and (stage := stages.next()).stageId() > last_stage_id:
        total += getattr(stage, metric)()
    return total
