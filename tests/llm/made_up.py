"""Helpers for building test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallytrace.llm.catalog import tokenizer_file

TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Émile émile K İ ΟΔΟΣ straße",
    "a\xa0b c  \u3000d \x85e \x1cf\x00g",
    "It's  2 o'clock ,\n\n  they'll say 'tis \r\nso ",
    "text  <|endoftext|> and\n<|startoftext|>more",
    "日本語 のテキスト 🙂🙂 é \u0301e",
    "x" * 3000,
]

# Names that the operators use for their own output or intermediate columns.
_CONFLICTING_COLUMNS = (
    "band block blocks code component_id copies count draw epoch first identity ids key label labels left length "
    "node offset part place queue rank right row score shard size start target turns uses vector whole words"
).split()


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_words(random: Random, count: int) -> list[str]:
    syllables = ["ba", "do", "ki", "lu", "men", "or", "sa", "té", "vi", "zu"]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    return " ".join(generate_words(random, count))


def junk(random: Random, count: int) -> str:
    """Generate low-quality text: either uppercase words with exclamation marks or a single repeated word."""
    if random.random() < 0.5:
        return " ".join(f"{word.upper()}!!" for word in generate_words(random, count))
    return " ".join(generate_words(random, 1) * count)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def tokenize_text(name: str, text: str | None, eos_token_id: int) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token."""
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))
