"""Entry points that run each corpus operator on the tables in a data directory with production parameters.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit

from tallytrace.llm.byte_network import ByteNetwork
from tallytrace.llm.chat import build_prefix_examples
from tallytrace.llm.embedding_dedup import find_near_duplicate_vectors
from tallytrace.llm.hamming_search import find_nearest_codes, sign_code
from tallytrace.llm.html_text import render_pages
from tallytrace.llm.jaccard_join import find_jaccard_components
from tallytrace.llm.licenses import scan_licenses
from tallytrace.llm.mixing import SourceMix, cyclic_weights
from tallytrace.llm.packing import pack_documents
from tallytrace.llm.quality import MIN_SCORE, fit_quality, quality_score
from tallytrace.llm.token_store import ids_crc32, read_token_store, write_token_store
from tallytrace.sources.tables import table_path
from tallytrace.storage import ScratchDir

SOURCE_WEIGHT_CYCLE = (3, 1, 2)

# (tokenizer file name, end-of-document token id)
PACKING_TOKENS = ("word_bpe_49k.json", 1)
STORED_TOKENS = ("byte_bpe_50k.json", 2)

# Vectors whose id is a multiple of this value are used as queries.
QUERY_SPACING = 20


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(train_quality_network(docs, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each segment's position and checksum."""
    return pack_corpus(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.95 and mark one per group as kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every web page as plain text, preserving its layout."""
    return render_pages(read_corpus_table(spark, data_dir, "pages"))


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth vector by Hamming distance between sign codes."""
    codes = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code("embedding").alias("code")
    )
    return find_nearest_codes(
        codes.filter(col("vec_id") % QUERY_SPACING == 0).toDF("query_id", "code"), codes
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to ORC and read the rows back, replacing the ids with a checksum per document."""
    path, (tokenizer_name, eos_id) = (
        output_dir or ScratchDir(spark, "tokens").path,
        STORED_TOKENS,
    )
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(tokenizer_name),
        eos_id,
    )
    return (
        read_token_store(spark, path)
        .withColumn("ids_crc32", ids_crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights of 3, 1 and 2, and return the number of words allocated to each document."""
    return build_source_mix(read_corpus_table(spark, data_dir, "documents")).allotment()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one training example per assistant turn, with a loss mask over that reply."""
    return build_prefix_examples(read_corpus_table(spark, data_dir, "conversations"))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def train_quality_network(docs: DataFrame, data_dir: str) -> ByteNetwork:
    return fit_quality(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_held_out()
        ),
    )


def build_source_mix(docs: DataFrame) -> SourceMix:
    return SourceMix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def pack_corpus(docs: DataFrame) -> DataFrame:
    tokenizer_name, eos_id = PACKING_TOKENS
    return pack_documents(docs, tokenizer_file(tokenizer_name), eos_id)


def _is_held_out() -> Column:
    return equal_null(crc32(col("doc_id").cast("string").cast("binary")) % 3, lit(1))
