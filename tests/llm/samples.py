"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import create_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "cell count digest draw end ids kept key label length n_copies n_rows n_shingles row salt score size sources toxic"
).split() + ["with.dot"]


def words(seed: int, n_words: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words of the form ``w123``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, n_words, vocabulary))


LONG_TEXT = random_text(-1, 450_000, vocabulary=3000)
EDGE_CASE_ROWS = [
    (-7, None, None, None),
    (1, "", "en", "a"),
    (2, " \t\n\x0b\x0c\r", "en", "a"),
    (3, "One", None, "b"),
    (4, "oNE", "en", None),
    (
        5,
        "É\x00 é\N{NO-BREAK SPACE}x \x1c 漢字 🙂 <|endoftext|> it's ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}",
        "fr",
        "b",
    ),
    (6, "a row that comes twice", "en", "a"),
    (6, "a row that comes twice", "en", "a"),
    (None, "a row without an id", "en", "b"),
    (8, "12 34 !?", "de", "a"),
    (2**62 + 1, LONG_TEXT, "en", "c"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples and add the ``CLASHING_NAMES`` columns."""
    df = create_dataframe(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra"))).repartition(
        n_partitions
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it emits one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)
