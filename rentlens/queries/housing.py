"""Analytical queries on rents and rental demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.plans import dashboard, demand, estimation, marts, nearby, rents
from rentlens.plans.panel import Panel
from rentlens.queries.results import publish_result, results_folder
from rentlens.sources.tables import RawTables, read_table


def rent_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each suburb's rent with the market average in the latest quarter."""
    return rents.rent_vs_market(_load_panel(spark, data_dir))


def rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year rent changes."""
    return rents.rent_trend(_load_panel(spark, data_dir))


def dwelling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suburb's mix of property types by bonds held."""
    return demand.dwelling_mix(_load_panel(spark, data_dir, "total_bonds"))


def rental_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new tenancies with total bonds held, per suburb and quarter."""
    return demand.rental_demand(
        _load_panel(spark, data_dir, "total_bonds", "new_bonds")
    )


def rent_by_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rents per suburb and property type, pivoted by bedroom count."""
    return rents.rent_by_dwelling(_load_panel(spark, data_dir))


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year change in bonds held for each suburb."""
    return demand.market_growth(_load_panel(spark, data_dir, "total_bonds"))


def cheapest_dearest_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest and ten most expensive suburbs per dwelling category and quarter."""
    return rents.rank_suburbs_by_rent(_load_panel(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yield from the latest rent and the past year's sale prices."""
    return rents.rental_yield(
        _load_panel(spark, data_dir), read_table(spark, data_dir, "sale_prices")
    )


def suburb_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the dashboard scorecard, with one row per suburb."""
    panel = _load_panel(spark, data_dir, "total_bonds", "new_bonds").stored()
    return publish_result(dashboard.scorecard(panel), data_dir, "suburb_scorecard")


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the market for each quarter by segment, by type and overall."""
    return demand.market_rollup(
        _load_panel(spark, data_dir, "total_bonds", "new_bonds")
    )


def annual_housing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by year, summing new bonds and taking the closing value of bonds held."""
    return demand.annual_summary(
        _load_panel(spark, data_dir, "total_bonds", "new_bonds")
    )


def rent_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rent's percentile rank within its dwelling category and quarter."""
    return rents.percentile_ranks(_load_panel(spark, data_dir))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rent quantiles per dwelling category and quarter."""
    return rents.rent_quantiles(_load_panel(spark, data_dir))


def chained_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained, like-for-like rent index per dwelling type."""
    return rents.chained_index(_load_panel(spark, data_dir, "total_bonds"))


def rent_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed quarters in each rent series and record how each value was obtained."""
    return rents.fill_gaps(_load_panel(spark, data_dir))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each rent series, such as values with mistyped digits."""
    return rents.detect_outliers(_load_panel(spark, data_dir))


def demand_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter of the year in which new tenancies peak in each suburb."""
    return demand.seasonality(_load_panel(spark, data_dir, "new_bonds"))


def suburb_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the suburbs within 3 km of each suburb with rent data, nearest first."""
    return nearby.neighbours(_locate_suburbs(RawTables.in_folder(spark, data_dir)))


def suburb_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each suburb's rents with those of its nearest neighbour."""
    raw = RawTables.in_folder(spark, data_dir)
    return nearby.compare_suburbs(
        Panel.from_raw(raw, bonds=()), nearby.nearest_neighbours(_locate_suburbs(raw))
    )


def cheaper_nearby_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three nearby suburbs with a lower rent for the same dwelling category."""
    raw = RawTables.in_folder(spark, data_dir)
    return nearby.cheaper_neighbours(
        Panel.from_raw(raw, bonds=()), _locate_suburbs(raw)
    )


def rent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent suburbs with similar rents into zones."""
    raw = RawTables.in_folder(spark, data_dir)
    return nearby.rent_zones(Panel.from_raw(raw, bonds=()), _locate_suburbs(raw))


def rent_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed current rents from neighbouring suburbs."""
    raw = RawTables.in_folder(spark, data_dir)
    return nearby.fill_from_neighbours(
        Panel.from_raw(raw, bonds=()), _locate_suburbs(raw)
    )


def rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rents up to four quarters ahead, and publish the forecasts and backtest errors."""
    forecasts = publish_result(
        estimation.forecast_rents(_load_panel(spark, data_dir)),
        data_dir,
        "rent_forecast",
    )
    publish_result(
        estimation.backtest_errors(forecasts), data_dir, "rent_forecast_errors"
    )
    return forecasts


def suppressed_rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate suppressed and held-out detail-level rents, and publish the estimates and holdout errors."""
    estimates = publish_result(
        estimation.estimate_suppressed(_load_panel(spark, data_dir)),
        data_dir,
        "rent_estimates",
    )
    publish_result(
        estimation.holdout_errors(estimates), data_dir, "rent_estimate_errors"
    )
    return estimates.filter(F.col("role") != "train")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts for both dashboards, and list them with their columns and sizes."""
    folder = f"{results_folder(spark, data_dir)}/dashboards"
    return dashboard.refresh_extracts(RawTables.in_folder(spark, data_dir), folder)


def _load_panel(spark: SparkSession, data_dir: str, *bonds: str) -> Panel:
    return Panel.from_raw(RawTables.in_folder(spark, data_dir), bonds=bonds)


def _locate_suburbs(raw: RawTables) -> DataFrame:
    return nearby.locate_suburbs(marts.suburb_dimension(raw))
