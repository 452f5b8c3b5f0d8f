"""Table steps that the corpus operators share. All are built-in DataFrame operations."""

import string
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.storage import replace_table, scratch_folder, work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most rows of a few fixed-width columns that are broadcast; a larger table is shuffled.
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = threading.Lock()


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The matches of `pattern` in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to shared storage and free the shuffle files behind them, which nothing reads again."""
    folder = _scratch_dir.get()
    path = (
        f"{folder}/{purpose}-{uuid.uuid4().hex}"
        if folder
        else work_folder(rows.sparkSession, purpose)
    )
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return replace_table(rows, path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Turn on the session's shuffle clean-up; the last thread to leave restores the setting."""
    with _writers_lock:
        writers, before = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writers[spark] = writers + 1, before
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            writers, before = _active_writers.pop(spark)
            if writers > 1:
                _active_writers[spark] = writers - 1, before
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def self_cleaning(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step so that its result is `stored`, and the tables that it stored on the way are removed."""

    @wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        with scratch_folder(rows.sparkSession) as folder:
            outer = _scratch_dir.set(folder)
            try:
                result = step(rows, *args, **options)
            finally:
                _scratch_dir.reset(outer)
            return stored(result, step.__name__.strip("_"))

    return run


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """The table, marked for broadcast only if `rows`, a counted bound on its size, is small enough."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """One row per doc_id, for operators whose results refer to other documents.

    A row without an id cannot be referred to and is left out. Rows that share an id are one document, and the
    one with the greatest text stands for it. Only ids are shuffled unless some repeat.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    standing = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return docs.groupBy("doc_id").agg(standing.alias("row")).select("row.*")


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most `size` rows, those with the lowest hash of `key`, so that every run takes the same."""
    draw = uniform(F.col(key), "sample")
    likely = rows.filter(draw < (2 * size + 100) / max(rows.count(), 1))
    return likely.orderBy(draw, *rows.columns).limit(size)


def uniform(key: Column, seed: str) -> Column:
    """A draw from [0, 1) that depends only on the key and the seed, so a retried task repeats it."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)
