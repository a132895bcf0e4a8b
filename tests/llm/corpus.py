"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = """
    key row count words grams at position fingerprint cell root leader doc twin found removed kept spans start
    ids pool length offset order part before shard slot secrets redacted language toxicity label terms payload
    size content page node block score rank""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra so ti ve wu ye zo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to test for name collisions."""
    return with_colliding_columns(create_df(spark, "doc_id bigint, text string", rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, "odd.name"]}
    )


def assert_colliding_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    names = [name for name in COLLIDING_COLUMNS if name not in overwritten_cols]
    assert all(list(row) == names for row in df.select(names).collect())
