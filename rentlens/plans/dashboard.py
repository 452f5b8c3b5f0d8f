"""Data extracts for the housing and occupation dashboards."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.labels import ALL_DWELLINGS
from rentlens.operators.columns import filter_by_values, union_all
from rentlens.operators.ranking import top_n_per_group, with_share_and_rank
from rentlens.plans import demand, marts, nearby, rents, staging
from rentlens.plans.panel import Panel
from rentlens.plans.workforce import DETAIL_CODE, GROUP_CODE, sum_workers_by
from rentlens.session import run_concurrently
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.storage import materialize, replace_table
from rentlens.sources.tables import RawTables


@dataclass(frozen=True)
class Selection:
    """Dashboard filters; None means no filter. Market-wide metrics always cover all suburbs."""

    suburbs: Sequence[str] | None = None
    areas: Sequence[str] | None = None
    quarters: Sequence[str] | None = None
    years: Sequence[int] | None = None

    def applied_to(self, df: DataFrame) -> DataFrame:
        filters = {
            "suburb": self.suburbs,
            "sa2_area": self.areas,
            "quarter": self.quarters,
            "year": self.years,
        }
        for column in filters.keys() & set(df.columns):
            df = filter_by_values(df, column, filters[column])
        return df


DEFAULT_SELECTION = Selection()


def scorecard(panel: Panel, quarter: str | None = None) -> DataFrame:
    """Return one row per suburb with its rent versus the market, trend, demand, growth and top dwelling type.

    The panel is read several times, so it should be materialized.
    """
    return _build_scorecards(panel.at(quarter)).drop("quarter")


def _build_scorecards(df: DataFrame) -> DataFrame:
    """Build the scorecard for each quarter in the given panel rows."""
    keys = ["suburb", "quarter"]
    is_overall = F.col("dwelling_type") == ALL_DWELLINGS
    overall = _with_market_gaps(df.filter(is_overall)).select(
        *keys,
        "median_rent",
        "gap_pct",
        rents.change_pct("median_rent", 4).alias("year_change_pct"),
        demand.turnover().alias("turnover"),
        "total_bonds",
        rents.change_pct("total_bonds", 4).alias("growth_pct"),
    )
    top_types = top_n_per_group(
        demand.type_shares(df.filter(~is_overall)),
        keys,
        ["type_rank", "dwelling_type"],
        1,
    )
    top_types = top_types.selectExpr(
        *keys, "dwelling_type as top_dwelling_type", "share as top_type_share"
    )
    return (
        df.select(*keys)
        .distinct()
        .join(overall, keys, "left")
        .join(top_types, keys, "left")
    )


def refresh_extracts(
    raw: RawTables,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Write one extract per visual to `<output_dir>/<dashboard>/<extract>` and return a manifest with row counts.

    The panel and the staged occupations are computed once and shared by all visuals. Every housing extract
    includes all selected quarters.
    """
    spark = raw.history("sub_rents").sparkSession
    staged = staging.stage_occupations(raw, city, selection.years).drop(
        GROUP_CODE, DETAIL_CODE
    )
    shared_inputs = run_concurrently(
        spark,
        {
            "panel": Panel.from_raw(raw, city).stored,
            "workforce": partial(materialize, staged, "workforce"),
        },
    )
    panel = shared_inputs["panel"]
    workforce = shared_inputs["workforce"]
    overall, detailed, all_rows = (
        filter_by_values(subset.long(), "quarter", selection.quarters)
        for subset in (panel.overall(), panel.detailed(), panel)
    )

    def build_suburb_map() -> DataFrame:
        locations = nearby.locate_suburbs(marts.suburb_dimension(raw, city))
        return _build_scorecards(all_rows).join(
            locations.drop("site"), "suburb", "left"
        )

    def build_occupation_mix(area_col: str, occupation_col: str) -> DataFrame:
        return with_share_and_rank(
            sum_workers_by(workforce, area_col, "year", occupation_col),
            [area_col, "year"],
            "workers",
            "rank",
        )

    extract_builders: dict[str, Callable[[], DataFrame]] = {
        "housing/suburb_map": build_suburb_map,
        "housing/rent_vs_market": partial(
            _with_market_gaps, overall.select("suburb", "quarter", "median_rent")
        ),
        "housing/rent_trend": partial(rents.rent_trend, panel),
        "housing/rent_by_dwelling": partial(rents.bedroom_rents, detailed),
        "housing/dwelling_mix": partial(demand.type_shares, detailed),
        "housing/rental_demand": partial(demand.rental_demand, panel),
        "housing/market_growth": partial(demand.market_growth, panel),
        "occupation/area_groups": partial(
            build_occupation_mix, "sa2_area", "occupation_group"
        ),
        "occupation/area_details": partial(
            build_occupation_mix, "sa2_area", "occupation_detail"
        ),
        "occupation/region_groups": partial(
            build_occupation_mix, "sa4_area", "occupation_group"
        ),
    }

    def write_extract(name: str) -> DataFrame:
        extract_df = replace_table(
            selection.applied_to(extract_builders[name]()), f"{output_dir}/{name}"
        )
        dashboard, extract = name.split("/")
        return extract_df.agg(
            F.lit(dashboard).alias("dashboard"),
            F.lit(extract).alias("extract"),
            F.lit(", ".join(extract_df.columns)).alias("columns"),
            F.count("*").alias("row_count"),
        )

    manifest_entries = run_concurrently(
        spark, {name: partial(write_extract, name) for name in extract_builders}
    )
    return materialize(union_all(manifest_entries.values()), "extracts")


def _with_market_gaps(overall: DataFrame) -> DataFrame:
    """Add each overall rent's gap to its quarter's market mean. The broadcast table has one row per quarter."""
    market_rents = overall.groupBy("quarter").agg(
        F.avg("median_rent").alias("market_rent")
    )
    return rents.with_market_gap(overall.join(F.broadcast(market_rents), "quarter"))
