"""Helpers for building small test corpora from random syllables."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "?!",
    "a\0b \x1f c",
    "It's  3.14,\r\n\n ok?\u00a0 \u2003x\u0085 e\u0301 \u0301! ΣΑΣ. İ <|endoftext|> 'll  ",
    "日本語のテキスト 🎬",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "variant spans rest start length score predicted report found class_id n_links rank rows stays bin size is_open"
    " node label draw host path rule verdict column_0 column_1 shard with.dot"
).split()


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(
    rng: random.Random, count: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return make_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name not already in ``df``, duplicating one of them."""
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit(name).alias(name) for name in [*names, names[0]]))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, ignoring column names."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
