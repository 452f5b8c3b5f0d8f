"""Streaming aggregations over bond sheet rows.

Both jobs use max aggregations. As a result, duplicates and arrival order cannot change the output,
skewed keys are partially aggregated before the shuffle, and there is no watermark to drop late rows.
`entries_df` is the static suburb list from `staging.list_entries`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.functions.periods import quarter_label_at, parse_quarter_columns
from rentlens.operators.columns import union_all
from rentlens.operators.reshape import quarter_array
from rentlens.plans.marts import JOIN_KEY, with_join_key
from rentlens.plans.panel import max_valid_sql
from rentlens.plans.staging import SERIES_KEYS, clean_sheet, join_suburb_entries
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.batches import KeyedTable
from rentlens.sources.storage import materialize
from rentlens.sources.tables import SHEET_MEASURES
from rentlens.streaming.sinks import start_stream


class LatestRents:
    """Upserts the latest rent for each series into `table`, flagging year-over-year increases above `steep_pct`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entries_df: DataFrame,
        city: City = DEFAULT_CITY,
        steep_pct: int = 10,
    ):
        self.folder = folder
        self.entries = materialize(entries_df, "suburb-list")
        self.city = city
        self.steep_pct = steep_pct
        self.table = KeyedTable(spark, f"{folder}/latest", SERIES_KEYS)

    def start(
        self, rents_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of rent sheet rows from any release."""
        sheet_quarters = parse_quarter_columns(rents_df.columns)
        quarters = sheet_quarters[0].through(sheet_quarters[-1])
        latest_by_quarter = quarter_array(
            rents_df,
            quarters,
            "max(if({0} > 0, struct(snapshot_ts, {0} as rent), null))",
        )
        cleaned_df = clean_sheet(rents_df.dropna(subset="dwelling"), self.city)
        series_df = join_suburb_entries(
            cleaned_df.groupBy(*SERIES_KEYS).agg(latest_by_quarter.alias("standing")),
            self.entries,
        )

        latest_index = F.array_max(
            F.transform("standing", lambda value, i: F.when(value.isNotNull(), i))
        )
        latest = F.get("standing", F.col("position"))
        year_ago = F.get("standing", F.col("position") - 4)
        latest_rent, year_ago_rent = (
            record["rent"].cast("decimal(20,0)") for record in (latest, year_ago)
        )
        latest_rents_df = (
            series_df.withColumn("position", latest_index)
            .dropna(subset="position")
            .select(
                *SERIES_KEYS,
                quarter_label_at(quarters, F.col("position")).alias("quarter"),
                latest["rent"].alias("median_rent"),
                latest["snapshot_ts"].alias("snapshot_ts"),
                year_ago["rent"].alias("rent_year_ago"),
                F.coalesce(
                    100 * latest_rent > (100 + self.steep_pct) * year_ago_rent,
                    F.lit(False),
                ).alias("steep_rise"),
            )
        )
        return start_stream(
            latest_rents_df, self.table.upsert, self.folder, trigger_interval
        )


class HeadlineFact:
    """Upserts the panel rows for each release's headline quarter (the quarter before publication) into `table`.

    The three sheets are unioned into one aggregation with fixed-size state per release and series. Stream-stream
    outer joins would require a watermark and would delay unmatched rent rows until it had passed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entries_df: DataFrame,
        city: City = DEFAULT_CITY,
    ):
        self.folder = folder
        self.entries = materialize(entries_df, "suburb-list")
        self.city = city
        self.table = KeyedTable(
            spark, f"{folder}/headline", ["snapshot_ts", *SERIES_KEYS]
        )

    def start(
        self, sheet_dfs: Mapping[str, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume the streams 'sub_rents', 'sub_all_bonds' and 'sub_new_bonds'."""
        measures_df = union_all(
            _headline_figures(sheet_dfs[table], measure)
            for table, measure in SHEET_MEASURES.items()
        )
        grouped = with_join_key(clean_sheet(measures_df, self.city)).groupBy(
            "snapshot_ts", "quarter", *JOIN_KEY
        )

        def aggregate_rent(condition: str) -> Column:
            return F.expr(
                max_valid_sql("median_rent", f"if({condition}, median_rent, null)")
            )

        # Rent series with null and -1 bedrooms stay separate, but share a join key and so match the same bonds.
        rent_series = [
            F.struct(
                F.expr(f"bool_or(measure = 'median_rent' and {condition})").alias(
                    "has_rent_row"
                ),
                bedrooms.alias("bedrooms"),
                aggregate_rent(condition).alias("median_rent"),
            )
            for condition, bedrooms in (
                ("bedrooms is not null", F.col("bedroom_key")),
                ("bedrooms is null", F.lit(None).cast("bigint")),
            )
        ]
        bond_aggs = [
            F.expr(max_valid_sql(measure, measure)).alias(measure)
            for measure in ("total_bonds", "new_bonds")
        ]
        headline_df = (
            join_suburb_entries(
                grouped.agg(F.array(*rent_series).alias("rent_series"), *bond_aggs),
                self.entries,
            )
            .select("*", F.inline("rent_series"))
            .filter("has_rent_row")
            .select("snapshot_ts", *SERIES_KEYS, "quarter", *SHEET_MEASURES.values())
        )
        return start_stream(
            headline_df, self.table.upsert, self.folder, trigger_interval
        )


def _headline_figures(sheet_df: DataFrame, measure: str) -> DataFrame:
    """Select each sheet row's value for its release's headline quarter."""
    sheet_quarters = parse_quarter_columns(sheet_df.columns)
    quarters = sheet_quarters[0].through(sheet_quarters[-1])
    quarter_index = (
        4 * (F.year("snapshot_ts") - sheet_quarters[0].year)
        + F.quarter("snapshot_ts")
        - sheet_quarters[0].number
        - 1
    )
    return sheet_df.filter(
        quarter_index.between(0, len(quarters) - 1) & F.col("dwelling").isNotNull()
    ).select(
        "snapshot_ts",
        "suburb",
        "dwelling",
        F.lit(measure).alias("measure"),
        quarter_label_at(quarters, quarter_index).alias("quarter"),
        F.get(quarter_array(sheet_df, quarters), quarter_index).alias(measure),
    )
