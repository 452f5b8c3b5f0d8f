"""Selection of snapshots and timestamped downloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.labels import download_prefix, download_time


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp_ntz literal, which is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def get_latest_snapshot_ts(df: DataFrame) -> datetime | None:
    """Return the latest snapshot_ts, or None for an empty table."""
    return df.agg(F.max("snapshot_ts")).first()[0]


def get_snapshot_at(df: DataFrame, snapshot_ts: datetime | None) -> DataFrame:
    """Return the rows of the given snapshot, or an empty DataFrame if `snapshot_ts` is None.

    Spark cannot skip Parquet row groups on a timestamp_ntz predicate, so other snapshots are pruned only if
    the table is partitioned by snapshot_ts.
    """
    return (
        df.limit(0)
        if snapshot_ts is None
        else df.filter(F.col("snapshot_ts") == timestamp_ntz_literal(snapshot_ts))
    )


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    return get_snapshot_at(df, get_latest_snapshot_ts(df))


def get_previous_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the second-latest snapshot, or an empty DataFrame if there is only one."""
    earlier = df.filter(F.col("snapshot_ts") < df.select(F.max("snapshot_ts")).scalar())
    return get_snapshot_at(df, get_latest_snapshot_ts(earlier))


def list_release_times(df: DataFrame) -> list[datetime]:
    """Return the distinct snapshot timestamps, oldest first, for jobs that run once per release."""
    return sorted(
        row.snapshot_ts for row in df.select("snapshot_ts").distinct().collect()
    )


def build_release_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct snapshot_ts with its previous_ts and next_ts."""
    window = Window.orderBy("snapshot_ts")
    adjacent_ts = {
        "previous_ts": F.lag("snapshot_ts").over(window),
        "next_ts": F.lead("snapshot_ts").over(window),
    }
    return df.select("snapshot_ts").distinct().withColumns(adjacent_ts)


def with_download_metadata(files: DataFrame) -> DataFrame:
    """Add the prefix and snapshot_ts parsed from each file_name; both are null if parsing fails."""
    file_name = F.col("file_name")
    return files.withColumns(
        {"prefix": download_prefix(file_name), "snapshot_ts": download_time(file_name)}
    )


def get_latest_downloads(files: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest file_name per group and prefix, breaking ties by the greatest name."""
    latest_file = F.max(F.struct("snapshot_ts", "file_name"))["file_name"].alias(
        "file_name"
    )
    parsed = with_download_metadata(files).filter(F.col("snapshot_ts").isNotNull())
    return parsed.groupBy(*group_cols, "prefix").agg(latest_file).drop("prefix")
