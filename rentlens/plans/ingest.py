"""Ingest landed workbooks and feed pages into five cleaned Parquet datasets.

The landing folder contains `workbooks/`, `suburbs/` and `occupations/`. The latest valid download of each
source is used, so an invalid download falls back to the previous valid one. Rejected downloads
are logged in a warning and listed under `<raw folder>/rejected/`; a `strict` run fails on them instead.

Validation results are cached under `<raw folder>/verdicts/`, so a run reads only new or changed downloads
and the latest valid download of each source, regardless of archive size.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.checks import profile_nulls
from rentlens.operators.columns import union_all, upper_case_columns
from rentlens.operators.joins import splittable_join
from rentlens.operators.snapshots import get_latest_downloads, with_download_metadata
from rentlens.session import run_concurrently
from rentlens.sources import feeds
from rentlens.sources.batches import RefreshableTable, publish
from rentlens.sources.landing import list_landing, open_files, report_rejected
from rentlens.sources.sheets import (
    BOND_LAYOUT,
    SheetLayout,
    quarters_by_header,
    wide_tables,
)
from rentlens.sources.storage import materialize, replace_table
from rentlens.sources.xlsx import decode_workbooks

log = logging.getLogger(__name__)

# Lineage columns, used only to trace a row to its download.
ORIGIN_COLUMNS = ("FILE_NAME", "DATASET", "ROW_NO")


@dataclass(frozen=True)
class IngestResult:
    """The ingested datasets, read back from storage and keyed by name."""

    datasets: dict[str, DataFrame]

    def profile(self) -> DataFrame:
        """Return the type, row count and null count of each data column in each dataset."""
        return union_all(
            profile_nulls(df.drop(*ORIGIN_COLUMNS)).select(
                F.lit(name).alias("dataset"), "*"
            )
            for name, df in self.datasets.items()
        )

    def previews(self, rows: int = 5) -> dict[str, DataFrame]:
        """Return the first rows of each dataset for inspection."""
        return {name: dataset.limit(rows) for name, dataset in self.datasets.items()}

    def validate(self) -> DataFrame:
        """Log each dataset's schema and preview, and return the profile."""
        profile = self.profile()
        previews = self.previews()
        samples = run_concurrently(
            profile.sparkSession,
            {name: preview.collect for name, preview in previews.items()},
        )
        for name, rows in samples.items():
            log.info(
                "%s: %s\n%s",
                name,
                previews[name].schema.toDDL(),
                "\n".join(str(row[:]) for row in rows),
            )
        return profile


def write_dataset(rows: DataFrame, raw_dir: str, name: str) -> DataFrame:
    """Overwrite `<raw_dir>/<name>.parquet` using upper-case column names, and read it back."""
    stem = name.lower().translate(str.maketrans(" -", "__"))
    return replace_table(upper_case_columns(rows), f"{raw_dir}/{stem}.parquet")


def ingest_workbooks(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    strict: bool = False,
    layout: SheetLayout = BOND_LAYOUT,
) -> dict[str, DataFrame]:
    """Write one dataset per sheet from each publisher's latest readable, complete workbook."""
    archive = _DownloadArchive(
        spark, landing_dir, raw_dir, "workbooks", ",".join(layout.datasets)
    )
    workbooks = decode_workbooks(archive.open_candidates(), layout.datasets)
    cells = splittable_join(
        workbooks.cells, archive.choose(workbooks.files, strict), ["file_name"]
    )
    steps = {"rows": lambda: materialize(wide_tables(cells, layout), "sheets")}
    wide_df = run_concurrently(
        spark, steps | {"headers": partial(_warn_of_later_quarters, cells, layout)}
    )["rows"]
    write_steps = {
        name: partial(
            write_dataset, wide_df.filter(F.col("dataset") == name), raw_dir, name
        )
        for name in layout.datasets.values()
    }
    return run_concurrently(spark, write_steps)


def ingest_feed(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    feed: feeds.Feed,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write a feed's dataset from each publisher's latest download that has no malformed pages."""
    archive = _DownloadArchive(
        spark, landing_dir, raw_dir, feed.name, ",".join(feed.fields)
    )
    files = archive.open_candidates()
    parsed = feeds.parse_pages(
        files.select("file_name", F.col("file_bytes").cast("string").alias("body")),
        feed,
    )
    fields_present = feeds.fields_present(feed).alias("fields_present")
    pages = materialize(
        parsed.select("file_name", "malformed", "records", fields_present), "pages"
    )
    downloads = pages.groupBy("file_name").agg(
        F.when(F.bool_or("malformed"), "malformed page").alias("problem")
    )
    selected_pages = splittable_join(
        pages, archive.choose(downloads, strict), ["file_name"]
    )
    feeds.require_fields(selected_pages, feed)
    records = feeds.feed_records(selected_pages, feed, ["file_name"]).drop("record_no")
    return {feed.dataset: write_dataset(records, raw_dir, feed.dataset)}


def ingest_all(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    strict: bool = False,
    layout: SheetLayout = BOND_LAYOUT,
) -> IngestResult:
    """Run the three ingestion steps concurrently. Raises StepsFailedError listing any that failed."""
    steps = {
        "workbooks": partial(
            ingest_workbooks, spark, landing_dir, raw_dir, strict, layout
        )
    }
    for feed in (feeds.SUBURB_FEED, feeds.OCCUPATION_FEED):
        steps[feed.name] = partial(
            ingest_feed, spark, landing_dir, raw_dir, feed, strict
        )
    return IngestResult(
        {
            name: df
            for datasets in run_concurrently(spark, steps).values()
            for name, df in datasets.items()
        }
    )


def _warn_of_later_quarters(cells: DataFrame, layout: SheetLayout) -> None:
    extra_quarters = (
        []
        if layout.open_ended
        else [
            q.label
            for q in quarters_by_header(cells, layout)
            if q not in layout.quarters
        ]
    )
    if extra_quarters:
        log.warning(
            "The workbooks also hold %s; an open-ended layout (--new-quarters) takes them in",
            ", ".join(extra_quarters),
        )


class _DownloadArchive:
    """A source's downloads with parseable names, and their cached validation results for the same `rules`."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        raw_dir: str,
        source: str,
        rules: str,
    ):
        self.source, self.raw_dir = source, raw_dir
        self.files = with_download_metadata(
            list_landing(spark, f"{landing_dir}/{source}")
        ).dropna(subset="snapshot_ts")
        fingerprint = F.xxhash64("file_id", "landed_at", "size", F.lit(rules)).alias(
            "mark"
        )
        self.marks = self.files.select("file_name", fingerprint)
        self.judged = None
        validation_cache = RefreshableTable(spark, f"{raw_dir}/verdicts/{source}")
        if validation_cache.exists():
            fingerprints = self.marks.groupBy("file_name").agg(
                F.bit_xor("mark").alias("state")
            )
            self.judged = (
                validation_cache.read()
                .join(fingerprints, ["file_name", "state"], "left_semi")
                .drop("state")
            )

    def open_candidates(self) -> DataFrame:
        """Read the file contents of downloads that have no cached validation result or are the latest valid ones."""
        if self.judged is None:
            return open_files(self.files)
        skipped = self.judged.join(
            get_latest_downloads(self.judged.filter("problem IS NULL")),
            "file_name",
            "left_anti",
        )
        return open_files(
            self.files.join(skipped.select("file_name"), "file_name", "left_anti")
        )

    def choose(self, new_results: DataFrame, strict: bool) -> DataFrame:
        """Return the latest valid file name for each prefix.

        Also persists the validation results (file_name, problem) and reports all rejected downloads.
        """
        dfs = [self.marks, new_results.withColumn("fresh", F.lit(True))]
        if self.judged is not None:
            dfs.append(self.judged.withColumn("fresh", F.lit(False)))
        agg_exprs = F.bit_xor("mark").alias("state"), F.max_by(
            "problem", "fresh"
        ).alias("problem")
        results = union_all(dfs).groupBy("file_name").agg(*agg_exprs)
        results = publish(results, f"{self.raw_dir}/verdicts/{self.source}")
        report_rejected(
            results.dropna(subset="problem"),
            self.source,
            f"{self.raw_dir}/rejected/{self.source}",
            strict,
        )
        return get_latest_downloads(results.filter("problem IS NULL"))
