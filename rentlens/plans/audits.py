"""Data quality audits that explain which records staging and the marts drop or cannot reconcile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import labels
from rentlens.functions.periods import quarter_label_at
from rentlens.operators.columns import union_all
from rentlens.operators.reshape import quarter_array, unpivot_quarters
from rentlens.operators.spelling import find_one_edit_pairs
from rentlens.plans import staging
from rentlens.plans.marts import BOND_TABLES, JOIN_KEY, with_join_key
from rentlens.plans.staging import SERIES_KEYS
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.storage import materialize
from rentlens.sources.tables import SHEET_MEASURES, RawTables


def label_outcomes(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Classify each sheet's raw suburb labels as 'no_label', 'out_of_range', 'unlisted' or 'kept'."""
    label = F.col("label")
    raw_labels = union_all(
        raw.current(table).select(
            F.lit(table).alias("dataset"), F.col("suburb").alias("label")
        )
        for table in SHEET_MEASURES
    )
    parsed = (
        raw_labels.groupBy("dataset", "label")
        .agg(F.count("*").alias("sheet_rows"))
        .withColumns(
            {
                "first_digits": labels.extract_first_digits(label),
                "suburb": labels.suburb_name(label, city),
            }
        )
    )
    outcome = (
        F.when(label.isNull(), "no_label")
        .when(~labels.in_postcode_range(label, city), "out_of_range")
        .when(F.col("list_entries").isNull(), "unlisted")
        .otherwise("kept")
    )
    return staging.join_suburb_entries(
        parsed, staging.list_entries(raw), "left"
    ).select(
        *parsed.columns,
        F.coalesce("list_entries", F.lit(0)).alias("list_matches"),
        outcome.alias("outcome"),
    )


def name_suggestions(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Suggest listed suburbs one edit away from each unlisted name. The suggestion is null if none match."""
    dropped = label_outcomes(raw, city).filter(F.col("outcome") == "unlisted")
    unlisted = materialize(dropped.select("suburb").distinct(), "unlisted")
    listed = (
        staging.list_entries(raw)
        .select(F.col("listed_as").alias("suggestion"))
        .filter(F.col("suggestion") != "")
    )
    suggestions = unlisted.join(find_one_edit_pairs(unlisted, listed), "suburb", "left")
    return suggestions.withColumn(
        "candidates", F.count("suggestion").over(Window.partitionBy("suburb"))
    )


def orphan_bonds(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Return bond series dropped from the fact table for having no matching rent row, with counts of the lost data."""
    quarters = staging.sheet_quarters(raw)
    bonds = union_all(
        staging.sheet_series(raw, table, quarters, city)
        .toDF(*SERIES_KEYS, "figures")
        .withColumn("measure", F.lit(SHEET_MEASURES[table]))
        for table in BOND_TABLES
    )
    series = bonds.groupBy("measure", *SERIES_KEYS).agg(
        (F.count("*") * len(quarters)).alias("lost_rows"),
        F.sum(F.size(F.array_compact("figures"))).alias("lost_figures"),
        F.sum(F.element_at("figures", -1)).alias("latest_bonds"),
    )
    rent_keys = (
        with_join_key(staging.clean_sheet(raw.current("sub_rents"), city))
        .select(*JOIN_KEY)
        .distinct()
    )
    orphans = with_join_key(series).join(rent_keys, JOIN_KEY, "left_anti")
    # Scale the counts because staging emits a sheet row once per matching entry in the suburb list.
    loss_cols = (
        (F.col(name) * F.col("list_entries")).alias(name)
        for name in ("lost_rows", "lost_figures", "latest_bonds")
    )
    return staging.join_suburb_entries(orphans, staging.list_entries(raw)).select(
        "measure", *SERIES_KEYS, *loss_cols
    )


def rent_coverage(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Classify each listed suburb's rent coverage as 'absent', 'suppressed', 'stale' or 'current'."""
    sheet = raw.current("sub_rents")
    quarters = staging.sheet_quarters(raw)
    published = (
        staging.with_suburb_join_key(staging.clean_sheet(sheet, city))
        .groupBy("listed_as")
        .agg(quarter_array(sheet, quarters, "count({0}) > 0").alias("published"))
    )
    quarters_with_rent = F.array_compact(
        F.transform(
            "published",
            lambda has_rent, i: F.when(has_rent, quarter_label_at(quarters, i)),
        )
    )
    coverage = (
        F.when(F.col("known").isNull(), "absent")
        .when(F.size("known") == 0, "suppressed")
        .when(F.array_max("known") < quarters[-1].label, "stale")
        .otherwise("current")
    )
    return (
        staging.list_entries(raw)
        .dropna(subset="listed_as")
        .join(published.withColumn("known", quarters_with_rent), "listed_as", "left")
        .select(
            F.col("listed_as").alias("suburb"),
            F.coalesce(F.array_size("known"), F.lit(0))
            .cast("bigint")
            .alias("quarters_with_rent"),
            F.array_min("known").alias("first_quarter"),
            F.array_max("known").alias("last_quarter"),
            coverage.alias("coverage"),
        )
    )


def subtotal_mismatches(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Return published all-dwellings bond subtotals that differ from the sum of the suburb's detail rows."""
    quarters = sorted(
        {
            quarter
            for table in BOND_TABLES
            for quarter in staging.sheet_quarters(raw, table)
        }
    )

    def aggregate_series(table: str) -> DataFrame:
        sheet = raw.current(table)
        max_values = quarter_array(sheet, quarters, "max({0})").alias("figures")
        series = staging.clean_sheet(sheet, city).groupBy(*SERIES_KEYS).agg(max_values)
        return staging.with_dwelling_scope(series).withColumn(
            "measure", F.lit(SHEET_MEASURES[table])
        )

    def build_sum_exprs(scope: str) -> str:
        return ", ".join(
            f"sum(if(dwelling_scope = '{scope}', figures[{i}], null))"
            for i in range(len(quarters))
        )

    suburb_totals = (
        union_all(map(aggregate_series, BOND_TABLES))
        .groupBy("measure", "suburb")
        .agg(
            F.expr(f"array({build_sum_exprs('All')}) as subtotal_series"),
            F.expr(f"array({build_sum_exprs('Detailed')}) as detail_series"),
        )
    )
    listed = staging.join_suburb_entries(suburb_totals, staging.list_entries(raw))
    return (
        unpivot_quarters(listed, quarters, ["subtotal", "detail"])
        .select(
            "measure",
            "suburb",
            "quarter",
            "subtotal",
            F.coalesce("detail", F.lit(0)).alias("detail_sum"),
        )
        .withColumn("difference", F.col("subtotal") - F.col("detail_sum"))
        .filter(F.col("difference") != 0)
    )
