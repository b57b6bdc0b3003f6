"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one, and all but the last return the ``documents``
schema. See the operators in ``tallytrace.llm`` for how nulls, empty texts and duplicate rows are
handled. Extra columns pass through to the last stage, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallytrace.llm import catalog
from tallytrace.llm.jaccard_join import drop_near_duplicates
from tallytrace.llm.quality import drop_low_quality
from tallytrace.session import build_session
from tallytrace.storage import ScratchDir, clearing_scratch, exists, publishing


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is treated as empty; without labels, nothing is dropped."""
    return drop_low_quality(docs, catalog.train_quality_network(docs, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are never treated as duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, so each document appears zero, one or two times. Null counts as its own source."""
    return catalog.build_source_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the segments with their ids. Empty text yields one EOS token."""
    return catalog.pack_corpus(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is published as Parquet at ``<output_dir>/<stage>``, by default in a new scratch directory.
    Rerunning with the same ``output_dir`` resumes from the first stage whose output is missing.
    """
    output_dir = output_dir or ScratchDir(spark, "pipeline").path
    docs = catalog.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not exists(spark, path):
            with clearing_scratch(), publishing(spark, path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
