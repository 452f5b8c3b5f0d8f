"""Rent levels, trends and rankings. Filtering by `suburbs` never affects market-wide metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import labels
from rentlens.functions.numbers import percent_of, sorted_median
from rentlens.functions.text import title_case
from rentlens.operators.columns import filter_by_values
from rentlens.operators.joins import null_safe_join
from rentlens.operators.ranking import (
    exact_medians,
    top_n_per_group,
    value_distribution,
)
from rentlens.plans.panel import Panel, lag_measure
from rentlens.plans.staging import SEGMENT_KEYS, SERIES_KEYS

WEEKS_PER_YEAR = 52
_MARKET_KEYS = [*SEGMENT_KEYS, "quarter"]


def change_pct(measure: str, quarters: int) -> Column:
    """Return the percentage change in a panel row's measure from its value `quarters` quarters earlier."""
    previous = lag_measure(measure, quarters)
    return percent_of(F.col(measure) - previous, previous)


def rent_vs_market(
    panel: Panel, quarter: str | None = None, suburbs: Sequence[str] | None = None
) -> DataFrame:
    """Compare each suburb's overall rent with the unweighted mean of all suburbs."""
    rents = panel.overall().at(quarter).select("suburb", "quarter", "median_rent")
    comparison = with_market_gap(
        rents.withColumn("market_rent", rents.select(F.avg("median_rent")).scalar())
    )
    return filter_by_values(comparison, "suburb", suburbs)


def with_market_gap(df: DataFrame) -> DataFrame:
    """Add the gap between median_rent and market_rent, in dollars and in percent."""
    gap = F.col("median_rent") - F.col("market_rent")
    return df.withColumns(
        {"gap": gap, "gap_pct": percent_of(gap, F.col("market_rent"))}
    )


def rent_trend(panel: Panel, suburbs: Sequence[str] | None = None) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year rent changes; a change is null if either rent is missing."""
    changes = {}
    for name, quarters in (("quarter_change", 1), ("year_change", 4)):
        changes[name] = F.col("median_rent") - lag_measure("median_rent", quarters)
        changes[f"{name}_pct"] = change_pct("median_rent", quarters)
    df = filter_by_values(panel.long(), "suburb", suburbs)
    return df.withColumns(changes).select(
        *SERIES_KEYS, "quarter", "median_rent", *changes
    )


def rent_by_dwelling(
    panel: Panel, quarter: str | None = None, suburbs: Sequence[str] | None = None
) -> DataFrame:
    """Return rents per suburb and dwelling type, pivoted by bedroom count (one to four)."""
    return bedroom_rents(
        filter_by_values(panel.detailed().at(quarter), "suburb", suburbs)
    ).drop("quarter")


def bedroom_rents(detailed: DataFrame) -> DataFrame:
    """Pivot the rents in detailed panel rows by bedroom count, per suburb, quarter and dwelling type."""
    rent_columns = [
        F.max(F.when(F.col("bedrooms") == count, F.col("median_rent"))).alias(
            f"rent_{count}_bed"
        )
        for count in (1, 2, 3, 4)
    ]
    return detailed.groupBy("suburb", "quarter", "dwelling_type").agg(*rent_columns)


def rank_suburbs_by_rent(panel: Panel, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cheapest and most expensive suburbs per dwelling segment and quarter."""
    rent = F.col("median_rent")
    candidates = _non_null_rents(panel).withColumn(
        "side", F.explode(F.lit(["cheapest", "dearest"]))
    )
    candidates = candidates.withColumn(
        "signed_rent", F.when(F.col("side") == "cheapest", rent).otherwise(-rent)
    )
    ranked = top_n_per_group(
        candidates, [*_MARKET_KEYS, "side"], ["signed_rent", "suburb"], top_n
    )
    return ranked.select(
        "quarter", *SEGMENT_KEYS, "side", "place", "suburb", "median_rent"
    )


def percentile_ranks(panel: Panel) -> DataFrame:
    """Compute each rent's exact percentile rank across all suburbs, per dwelling segment and quarter."""
    rents = _non_null_rents(panel)
    distribution = value_distribution(rents, _MARKET_KEYS, "median_rent")
    return null_safe_join(rents, distribution, [*_MARKET_KEYS, "median_rent"]).select(
        *rents.columns,
        F.col("total").alias("peers"),
        F.col("median").alias("market_median"),
        F.coalesce(percent_of(F.col("below"), F.col("total") - 1), F.lit(0.0)).alias(
            "percentile"
        ),
    )


def rent_quantiles(
    panel: Panel,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate rent quantiles per dwelling segment and quarter, with rank error at most 1/accuracy."""
    quantiles = F.percentile_approx(
        "median_rent", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        _non_null_rents(panel)
        .groupBy(*_MARKET_KEYS)
        .agg(F.count("*").alias("suburbs"), quantiles.alias("bands"))
        .select(
            *_MARKET_KEYS,
            "suburbs",
            *(F.col("bands")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def chained_index(panel: Panel) -> DataFrame:
    """Compute a chain-linked, like-for-like rent index per dwelling type, starting at 100.

    Each link uses only series with a rent in both consecutive quarters, weighted by the earlier quarter's
    total bonds, so suppressed values and changes in the suburb mix do not affect the index.
    """
    rent = F.col("median_rent")
    prev_rent = lag_measure("median_rent", 1)
    prev_bonds = lag_measure("total_bonds", 1)
    weight = F.when(
        rent.isNotNull() & prev_rent.isNotNull() & (prev_bonds > 0),
        prev_bonds.cast("double"),
    )
    link = F.try_divide(F.sum(weight * rent), F.sum(weight * prev_rent))
    quarterly = panel.long().groupBy("dwelling_type", "quarter")
    links = quarterly.agg(F.count(weight).alias("matched_series"), link.alias("link"))
    cumulative_window = Window.partitionBy("dwelling_type").orderBy("quarter")
    return links.withColumn(
        "rent_index",
        100 * F.product(F.coalesce("link", F.lit(1.0))).over(cumulative_window),
    )


def fill_gaps(panel: Panel) -> DataFrame:
    """Linearly interpolate interior gaps in each rent series and forward-fill trailing gaps."""
    # For each quarter in a series, find the indices of the nearest non-null rents at or before it and at or after it.
    index_exprs = [
        f"if(median_rent_series[{i}] is null, null, {i})"
        for i in range(len(panel.quarters))
    ]
    index_refs = [f"known[{i}]" for i in range(len(index_exprs))]
    prev_indices = ", ".join(
        f"coalesce({', '.join(index_refs[i::-1])})" for i in range(len(index_refs))
    )
    next_indices = ", ".join(
        f"coalesce({', '.join(index_refs[i:])})" for i in range(len(index_refs))
    )
    series = panel.series.selectExpr("*", f"array({', '.join(index_exprs)}) as known")
    series = series.selectExpr(
        "*", f"array({prev_indices}) as back", f"array({next_indices}) as ahead"
    )

    position = F.col("position")
    start = F.get("back", position)
    end = F.get("ahead", position)
    prev_rent, next_rent = (
        F.get("median_rent_series", index).cast("double") for index in (start, end)
    )
    method = (
        F.when(start.isNull(), "missing")
        .when(start == position, "observed")
        .when(end.isNull(), "carried")
        .otherwise("interpolated")
    )
    filled = prev_rent + F.coalesce(
        F.try_divide((next_rent - prev_rent) * (position - start), end - start),
        F.lit(0.0),
    )
    columns = [
        filled.alias("filled_rent"),
        method.alias("method"),
        (position - start).alias("quarters_since"),
    ]
    return (
        Panel(series, panel.quarters).long().select(*SERIES_KEYS, "quarter", *columns)
    )


def detect_outliers(
    panel: Panel,
    min_quarters: int = 8,
    mad_threshold: float = 6,
    min_share: float = 0.25,
) -> DataFrame:
    """Return outlier rents, based on each series' median absolute deviation (MAD).

    An outlier differs from its series median by more than both `mad_threshold` MADs and `min_share` of that median.
    """
    observed = F.col("known")
    median = F.col("series_median")
    abs_deviations = F.zip_with(
        observed,
        F.array_repeat(median, F.size(observed)),
        lambda rent, med: F.abs(rent - med),
    )
    series = (
        panel.series.withColumn(
            "known", F.sort_array(F.array_compact("median_rent_series"))
        )
        .withColumn(
            "series_median",
            F.when(F.size(observed) >= min_quarters, sorted_median(observed)),
        )
        .withColumn("deviation_median", sorted_median(F.sort_array(abs_deviations)))
    )
    deviation = F.col("median_rent") - median
    return (
        Panel(series, panel.quarters)
        .long()
        .filter(
            F.abs(deviation)
            > F.greatest(mad_threshold * F.col("deviation_median"), min_share * median)
        )
        .select(
            *SERIES_KEYS, "quarter", "median_rent", "series_median", "deviation_median"
        )
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
    )


def rental_yield(panel: Panel, sales: DataFrame) -> DataFrame:
    """Compute gross yield per series: annualized latest rent divided by the past year's exact median sale price."""
    latest_quarter = panel.quarters[-1]
    sold_on = F.col("sold_on")
    dwelling = F.col("dwelling")
    join_keys = ["listed_as", *SEGMENT_KEYS]
    recent_sales = (
        sales.filter(
            (sold_on >= latest_quarter.plus(-3).first_day)
            & (sold_on < latest_quarter.plus(1).first_day)
        )
        .filter(
            (F.col("price") > 0) & F.col("suburb").isNotNull() & dwelling.isNotNull()
        )
        .select("sale_id", "suburb", "dwelling", "price")
        .distinct()
        .select(
            title_case(F.col("suburb")).alias("listed_as"),
            labels.dwelling_type(dwelling).alias("dwelling_type"),
            labels.bedrooms(dwelling).alias("bedrooms"),
            "price",
        )
    )
    prices = exact_medians(recent_sales, join_keys, "price")
    rents = (
        panel.detailed()
        .at()
        .dropna(subset="median_rent")
        .withColumn("listed_as", title_case(F.col("suburb")))
    )
    return null_safe_join(rents, prices, join_keys).select(
        *SERIES_KEYS,
        "median_rent",
        F.col("total").alias("sale_count"),
        F.col("median").alias("median_price"),
        percent_of(
            F.col("median_rent").cast("double") * WEEKS_PER_YEAR, F.col("median")
        ).alias("gross_yield_pct"),
    )


def _non_null_rents(panel: Panel) -> DataFrame:
    return (
        panel.long()
        .select(*SERIES_KEYS, "quarter", "median_rent")
        .filter(F.col("median_rent").isNotNull())
    )
