"""Small synthetic corpora for the operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    count size words lines runs rank score kept label block start position term spans content row doc found level
    stratum copies rate topic n_tokens host verdict toxic quality item_id
""".split()


def make_documents(
    spark: SparkSession, texts: list, num_partitions: int = 3
) -> DataFrame:
    """Build documents from texts (numbered from 0) or (doc_id, text, ...) tuples, adding conflicting columns."""
    rows = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(texts)
    ]
    padded_rows = [(*row, *(None,) * (4 - len(row))) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_null_and_duplicate_ids(texts: list) -> tuple[list[tuple], dict]:
    """Return rows with null and duplicate IDs added, and the expected text per ID after deduplication."""
    next_id = len(texts)
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (0, texts[0]),
        (next_id, "a lesser text"),
        (next_id, "the greater text"),
    ]
    return rows, dict(enumerate([*texts, "the greater text"]))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)
