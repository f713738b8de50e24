"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tellerlake.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = {
    "aa": "ka to mi su ne ro ya shi ku ha".split(),
    "bb": "stra ven dor lich berg ung ein wal keit ö".split(),
    "cc": "ло ви да ст пре мо ну ка зы ть".split(),
}

# Column names that collide with the operators' output or intermediate columns, or that require quoting.
CONFLICTING_COLUMNS = (
    "row count key _key _key_ _lookup__key _measures _range _rank _identity size weight target fingerprint "
    "component text_key n_words n_tokens Score selected _resampled_selected _mentions a.b `tick"
).split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3))))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(("",) * 10 + (",", ".")) for word in words)


def edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (900, None, None, None, None),
        (901, "", "aa", "web", 0),
        (902, " \t\n\x0b\x0c\r ", "aa", "web", 7),
        (903, "12 345 ... !!", "aa", "", 13),
        (904, "Ünï ÇODÉ 中文 😀 a b \x00 İß", "bb", "Ünï", None),
        (None, generate_text("nameless", 40), "aa", "web", 1),
        (None, generate_text("nameless too", 40), None, None, 1),
        *[(905, generate_text("thrice", 60), "aa", "books", 1)] * 3,
        (906, generate_text("one id", 30), "aa", "books", 1),
        (906, generate_text("two texts", 30, "bb"), "bb", "news", 1),
        (-907, "word", "aa", "news", 4),
        (908, generate_text("long", 150_000), "aa", "web", 1),
        (909, "x" * 70_000, "aa", "web", 1),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Missing columns are null."""
    return create_df(spark, SCHEMAS["documents"], rows).repartition(3)


def texts(spark: SparkSession, values: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with one row per text and sequential IDs starting at 0."""
    return create_corpus_df(spark, enumerate(values))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])
