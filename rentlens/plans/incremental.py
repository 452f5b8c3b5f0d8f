"""Incrementally load the stored housing tables, one release at a time, by append or upsert."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.periods import Quarter, quarter_ordinal
from rentlens.operators.reshape import row_weight
from rentlens.operators.snapshots import timestamp_ntz_literal
from rentlens.plans.marts import JOIN_KEY, MEASURES, housing_fact, with_join_key
from rentlens.plans.panel import Panel
from rentlens.plans.staging import SERIES_KEYS, sheet_quarters
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.batches import KeyedTable, RefreshableTable
from rentlens.sources.tables import SHEET_MEASURES, RawTables

HOUSING_KEY = [*SERIES_KEYS, "quarter"]


def published_quarters(
    quarters: Sequence[Quarter], release: datetime | None
) -> list[Quarter]:
    """Return the quarters that ended before `release`; sheet columns for later quarters are empty."""
    return [
        quarter
        for quarter in quarters
        if release is None or quarter < Quarter.containing(release)
    ]


class HousingFactTable(RefreshableTable):
    """The stored housing fact table, partitioned by quarter."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="quarter")

    def high_water_mark(self) -> str:
        """Return the latest stored quarter without scanning rows, or '' (which sorts first) if there is none."""
        batch_partitions = (
            table.partitions(batch)
            for table, batches in self.live_parts()
            for batch in batches
        )
        return max(
            (quarter for quarters in batch_partitions for quarter in quarters),
            default="",
        )


def append_new_quarters(
    raw: RawTables,
    table: HousingFactTable,
    city: City = DEFAULT_CITY,
    release: datetime | None = None,
    full_refresh: bool = False,
) -> None:
    """Create the housing fact table, or append the quarters after its high-water mark.

    Only the new quarters' columns are read. Existing rows are never updated, so applying revisions or
    backfilling a late-arriving suburb requires a `full_refresh`. If `release` is given, sources are read
    as of that time and it is used as snapshot_ts. Raises SchemaError before writing if the columns have changed.
    """
    raw = raw.as_of(release) if release else raw
    raw.pin(*SHEET_MEASURES, "raw_suburbs")
    should_rebuild = full_refresh or not table.exists()
    watermark = "" if should_rebuild else table.high_water_mark()
    quarters = [
        quarter
        for quarter in published_quarters(sheet_quarters(raw), release)
        if quarter.label > watermark
    ]
    fact_df = housing_fact(raw, city, quarters)
    if release:
        fact_df = fact_df.withColumn("snapshot_ts", timestamp_ntz_literal(release))
    if should_rebuild:
        table.replace(fact_df)
        return
    table.require_columns_of(fact_df)
    if quarters:
        table.append(fact_df)


def append_releases(
    spark: SparkSession, raw: RawTables, path: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Load every rent release, oldest first, into the append-only fact table at `path` and return the table."""
    table = HousingFactTable(spark, path)
    # If there are no releases, run once on empty input so the table is still created.
    for release in raw.releases("sub_rents") or [datetime.min]:
        append_new_quarters(raw, table, city, release)
    return table.read()


def merge_release(
    raw: RawTables, table: KeyedTable, release: datetime, city: City = DEFAULT_CITY
) -> None:
    """Upsert a release, writing only new and changed rows.

    Keys missing from the release are retained. Raises SchemaError before writing if the columns have changed.
    """
    raw = raw.as_of(release)
    panel = Panel.from_raw(
        raw, city, published_quarters(sheet_quarters(raw), release), keyed=True
    )
    release_ts = timestamp_ntz_literal(release)
    audit_cols = {
        "first_seen_ts": release_ts,
        "last_changed_ts": release_ts,
        "revisions": F.lit(0).cast("bigint"),
    }
    changes = panel.long().select(*HOUSING_KEY, *MEASURES).withColumns(audit_cols)
    if table.exists():
        table.require_columns_of(changes)
        changes = (
            _join_stored_rows(panel, table)
            .filter(
                " OR ".join(
                    [
                        "stored IS NULL",
                        *(f"NOT stored.{name} <=> {name}" for name in MEASURES),
                    ]
                )
            )
            .withColumns(audit_cols)
            .withColumn(
                "first_seen_ts", F.coalesce("stored.first_seen_ts", "first_seen_ts")
            )
            .withColumn(
                "revisions", F.coalesce(F.col("stored.revisions") + 1, "revisions")
            )
            .select(*changes.columns)
        )
    table.upsert(changes, table.next_batch())


def _join_stored_rows(panel: Panel, table: KeyedTable) -> DataFrame:
    """Return the panel rows with a `stored` struct holding the latest stored row for each key, or null.

    Joining at series grain shuffles far less data than joining by quarter. Reusing the join key of the panel's
    sheets avoids another shuffle on either side. A series has at most one stored row per quarter and
    batch since the table was last compacted.
    """
    # JOIN_KEY encodes null bedrooms as -1, so use separate slots to distinguish null from an actual -1.
    slot = 2 * quarter_ordinal(F.col("quarter")) + F.isnull("bedrooms").cast("int")
    version = F.struct(
        "load_batch", slot.alias("slot"), *MEASURES, "first_seen_ts", "revisions"
    )
    versions_desc = F.sort_array(F.collect_list(version), asc=False).alias("versions")
    stored = with_join_key(table.read_live()).groupBy(*JOIN_KEY).agg(versions_desc)
    series = panel.series.join(stored, JOIN_KEY, "left")
    df = Panel(
        series.withColumn("slots", F.col("versions.slot")), panel.quarters
    ).long()
    return df.withColumn(
        "stored", F.get("versions", F.array_position("slots", slot).cast("int") - 1)
    )


def merge_releases(
    spark: SparkSession, raw: RawTables, path: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Upsert every rent release newer than the last change to the table at `path` and return the table."""
    table = KeyedTable(spark, path, HOUSING_KEY)
    watermark = (
        table.read_live().agg(F.max("last_changed_ts")).first()[0]
        if table.exists()
        else None
    )
    for release in raw.releases("sub_rents") or [datetime.min]:
        if watermark is None or release > watermark:
            merge_release(raw, table, release, city)
    return table.read()


def find_fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the stored fact table and a full rebuild, applying any row weights."""
    columns = [*HOUSING_KEY, *MEASURES]
    count_cols = ("stored_rows", "rebuilt_rows")
    return (
        stored.select(*columns, row_weight(stored), F.lit(0))
        .union(rebuilt.select(*columns, F.lit(0), row_weight(rebuilt)))
        .toDF(*columns, *count_cols)
        .groupBy(*columns)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(F.col("stored_rows") != F.col("rebuilt_rows"))
    )
