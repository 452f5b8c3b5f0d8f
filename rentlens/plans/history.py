"""Track changes in source data between consecutive releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.text import title_case
from rentlens.operators.reshape import quarter_array, unpivot_quarters
from rentlens.operators.snapshots import get_previous_snapshot, build_release_calendar
from rentlens.plans import staging
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.tables import RawTables


def rent_revisions(raw: RawTables) -> DataFrame:
    """Return the SCD Type 2 history of each raw rent value; valid_from is inclusive and valid_to is exclusive.

    Each series is aggregated to one row per release and compared with the previous and next releases.
    Only values that start or end a version are kept, and window partitions hold at most one row per release.
    """
    sheet = raw.history("sub_rents")
    quarters = staging.sheet_quarters(raw)
    series_keys = ["suburb", "dwelling"]
    window = Window.partitionBy(*series_keys).orderBy("snapshot_ts")

    def get_adjacent(shift_fn, ts_col: str):
        return F.when(
            shift_fn("snapshot_ts").over(window) == F.col(ts_col),
            shift_fn("median_rent_series").over(window),
        )

    releases = (
        sheet.dropna(subset=series_keys)
        .groupBy(*series_keys, "snapshot_ts")
        .agg(quarter_array(sheet, quarters, "max({0})").alias("median_rent_series"))
        .join(build_release_calendar(sheet), "snapshot_ts")
        .withColumns(
            {
                "before_series": get_adjacent(F.lag, "previous_ts"),
                "after_series": get_adjacent(F.lead, "next_ts"),
            }
        )
    )
    rent = F.col("median_rent")
    version_boundaries = (
        unpivot_quarters(releases, quarters, ["median_rent", "before", "after"])
        .withColumns(
            {
                "opens": ~rent.eqNullSafe(F.col("before")),
                "closes": ~rent.eqNullSafe(F.col("after")),
            }
        )
        .filter(rent.isNotNull() & (F.col("opens") | F.col("closes")))
    )
    version_window = Window.partitionBy(*series_keys, "quarter").orderBy("snapshot_ts")
    versions = version_boundaries.withColumns(
        {
            "version": F.count_if("opens").over(version_window).cast("int"),
            "valid_from": F.col("snapshot_ts"),
            "valid_to": F.when(F.col("closes"), F.col("next_ts")).otherwise(
                F.lead("next_ts").over(version_window)
            ),
        }
    )
    return versions.filter("opens").select(
        *series_keys, "quarter", "version", "median_rent", "valid_from", "valid_to"
    )


def suburb_list_changes(raw: RawTables) -> DataFrame:
    """Return the suburbs 'added', 'removed' or 'moved' in each suburb list snapshot after the first."""
    snapshots = raw.history("raw_suburbs")
    point = F.when(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
        F.struct("longitude", "latitude"),
    )
    suburbs = (
        snapshots.groupBy(
            "snapshot_ts", title_case(F.col("suburb_name")).alias("suburb")
        )
        .agg(F.min(point).alias("point"))
        .filter(F.col("suburb") != "")
        .join(build_release_calendar(snapshots), "snapshot_ts")
    )
    # Each row is used twice: as the new value in its own snapshot's diff and as the old value in the next.
    is_new = F.col("is_new")
    diff_ts = F.when(~is_new, F.col("next_ts")).when(
        F.col("previous_ts").isNotNull(), F.col("snapshot_ts")
    )
    old = F.min(F.when(~is_new, F.col("point")))
    new = F.min(F.when(is_new, F.col("point")))
    change = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(~old.eqNullSafe(new), "moved")
    )
    coordinates = [
        location[axis].alias(f"{prefix}_{axis}")
        for prefix, location in (("old", old), ("new", new))
        for axis in ("longitude", "latitude")
    ]
    return (
        suburbs.withColumn("is_new", F.explode(F.lit([True, False])))
        .withColumn("snapshot_ts", diff_ts)
        .dropna(subset="snapshot_ts")
        .groupBy("snapshot_ts", "suburb")
        .agg(change.alias("change"), *coordinates)
        .dropna(subset="change")
    )


def projection_revisions(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Return the differences between the latest and previous occupation releases by area, group and year."""
    previous = get_previous_snapshot(raw.history("raw_occupations"))
    group_keys = ["sa2_area", "occupation_group_code", "year"]

    def stage_snapshot(snapshot: DataFrame, value_col: str) -> DataFrame:
        staged = staging.unpivot_years(
            staging.clean_occupations(snapshot, city), **{value_col: "sc2"}
        )
        return staged.select(*group_keys, value_col).dropna()

    old = F.col("old_workers")
    new = F.col("new_workers")
    return (
        stage_snapshot(previous, "old_workers")
        .unionByName(
            stage_snapshot(raw.current("raw_occupations"), "new_workers"),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(F.sum(old).alias("old_workers"), F.sum(new).alias("new_workers"))
        .filter(~old.eqNullSafe(new))
        .withColumn("difference", F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0)))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("restated"),
        )
    )
