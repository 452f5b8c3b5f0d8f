"""Rental market size and activity metrics.

Bonds held are semi-additive: they can be summed across suburbs but never across quarters. New bonds are additive.
Filtering by `suburbs` never affects market-wide metrics.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import weighted_mean
from rentlens.operators.columns import filter_by_values
from rentlens.operators.joins import null_safe_join
from rentlens.operators.ranking import with_share_and_rank
from rentlens.plans.panel import Panel, lag_measure
from rentlens.plans.rents import change_pct
from rentlens.plans.staging import SEGMENT_KEYS, SERIES_KEYS


def turnover() -> Column:
    """Return the ratio of new tenancies to existing tenancies."""
    return F.try_divide("new_bonds", "total_bonds")


def market_totals() -> list[Column]:
    """Return bond total and weighted rent aggregates for panel rows of a single quarter and scope."""
    return [
        F.sum("total_bonds").alias("total_bonds"),
        F.sum("new_bonds").alias("new_bonds"),
        weighted_mean(F.col("median_rent"), F.col("total_bonds")).alias(
            "weighted_rent"
        ),
    ]


def dwelling_mix(
    panel: Panel, quarter: str | None = None, suburbs: Sequence[str] | None = None
) -> DataFrame:
    """Return bonds held by suburb and dwelling type, with each type's share and rank within the suburb."""
    return type_shares(
        filter_by_values(panel.detailed().at(quarter), "suburb", suburbs)
    ).drop("quarter")


def type_shares(detailed: DataFrame) -> DataFrame:
    """Compute `dwelling_mix` for each quarter in the given detailed panel rows."""
    by_type = detailed.dropna(subset="total_bonds").groupBy(
        "suburb", "quarter", "dwelling_type"
    )
    totals = by_type.agg(F.sum("total_bonds").alias("bonds_held"))
    return with_share_and_rank(totals, ["suburb", "quarter"], "bonds_held", "type_rank")


def rental_demand(panel: Panel, suburbs: Sequence[str] | None = None) -> DataFrame:
    """Return turnover by suburb and quarter, along with market-wide turnover."""
    df = panel.overall().long().withColumn("turnover", turnover())
    ratio = F.try_divide(
        F.sum(F.col("new_bonds").cast("double")),
        F.sum(F.col("total_bonds").cast("double")),
    )
    market_turnover = (
        df.dropna(subset="turnover")
        .groupBy("quarter")
        .agg(ratio.alias("market_turnover"))
    )
    joined = filter_by_values(df, "suburb", suburbs).join(
        F.broadcast(market_turnover), "quarter", "left"
    )
    return joined.select(
        "suburb", "quarter", "new_bonds", "total_bonds", "turnover", "market_turnover"
    )


def market_growth(panel: Panel, suburbs: Sequence[str] | None = None) -> DataFrame:
    """Return the year-on-year change in bonds held for each suburb."""
    bonds_year_ago = lag_measure("total_bonds", 4)
    return filter_by_values(panel.overall().long(), "suburb", suburbs).select(
        "suburb",
        "quarter",
        "total_bonds",
        bonds_year_ago.alias("bonds_year_ago"),
        (F.col("total_bonds") - bonds_year_ago).alias("growth"),
        change_pct("total_bonds", 4).alias("growth_pct"),
    )


def market_rollup(panel: Panel) -> DataFrame:
    """Roll up each quarter to the 'segment', 'type' and 'market' levels, using detailed rows only."""
    detailed = panel.detailed()
    level = F.when(F.grouping("bedrooms") == 0, "segment").when(
        F.grouping("dwelling_type") == 0, "type"
    )
    level = level.otherwise("market").alias("level")
    grouping_sets = [["quarter", *SEGMENT_KEYS[:depth]] for depth in (2, 1, 0)]
    totals = detailed.long().groupingSets(grouping_sets, "quarter", *SEGMENT_KEYS)
    totals = totals.agg(
        level, F.avg("median_rent").alias("mean_rent"), *market_totals()
    )
    # Every series covers every quarter, so count suburbs once per level rather than once per quarter.
    suburb_counts = detailed.series.rollup(*SEGMENT_KEYS).agg(
        level, F.count_distinct("suburb").alias("suburbs")
    )
    return null_safe_join(totals, suburb_counts, ["level", *SEGMENT_KEYS]).select(
        "quarter",
        "level",
        *SEGMENT_KEYS,
        "suburbs",
        "total_bonds",
        "new_bonds",
        "mean_rent",
        "weighted_rent",
    )


def annual_summary(panel: Panel) -> DataFrame:
    """Return rent statistics, total new bonds and closing bonds held for each series and year."""

    def year_summary_sql(year: int, positions: list[int]) -> str:
        rents, total_bonds, new_bonds = (
            [f"{measure}_series[{i}]" for i in positions]
            for measure in ("median_rent", "total_bonds", "new_bonds")
        )
        rent_count = " + ".join(f"bigint({rent} is not null)" for rent in rents)
        return f"""struct(
            {year}L as year,
            {rent_count} as rent_quarters,
            try_divide({_sum_non_null_sql([f"double({rent})" for rent in rents])}, {rent_count}) as mean_rent,
            least({", ".join(rents)}, null) as lowest_rent,
            greatest({", ".join(rents)}, null) as highest_rent,
            {_sum_non_null_sql(new_bonds)} as new_bonds,
            coalesce({", ".join(reversed(total_bonds))}) as closing_bonds)"""

    years_sql = ", ".join(
        year_summary_sql(year, positions)
        for year, positions in _positions_by_year(panel).items()
    )
    return panel.series.selectExpr(*SERIES_KEYS, f"inline(array({years_sql}))")


def seasonality(panel: Panel) -> DataFrame:
    """Compute each suburb's quarterly seasonal index of new tenancies, using complete years only."""
    full_year_positions = [
        positions
        for positions in _positions_by_year(panel).values()
        if len(positions) == 4
    ]
    years_sql = ", ".join(
        f"slice(new_bonds_series, {positions[0] + 1}, 4)"
        for positions in full_year_positions
    )
    complete_years = F.filter(
        F.expr(f"cast(array({years_sql}) as array<array<bigint>>)"),
        lambda year: F.forall(year, lambda bonds: bonds.isNotNull()),
    )
    zero = F.lit(0).cast("bigint")
    quarter_sums = F.aggregate(
        "years", F.array_repeat(zero, 4), lambda acc, year: F.zip_with(acc, year, _add)
    )
    quarter_of_year = F.col("position") + 1
    new_bonds = F.col("new_bonds")
    return (
        panel.overall()
        .series.select("suburb", complete_years.alias("years"))
        .select(
            "suburb",
            F.size("years").cast("bigint").alias("full_years"),
            quarter_sums.alias("sums"),
        )
        .withColumn("total", F.aggregate("sums", zero, _add))
        .select("*", F.posexplode("sums").alias("position", "new_bonds"))
        .select(
            "suburb",
            quarter_of_year.alias("quarter_of_year"),
            "full_years",
            "new_bonds",
            F.try_divide(new_bonds * 4.0, "total").alias("seasonal_index"),
            (quarter_of_year == F.array_position("sums", F.array_max("sums"))).alias(
                "is_peak"
            ),
        )
        .dropna(subset="seasonal_index")
    )


def _positions_by_year(panel: Panel) -> dict[int, list[int]]:
    by_year = groupby(range(len(panel.quarters)), key=lambda i: panel.quarters[i].year)
    return {year: list(positions) for year, positions in by_year}


def _sum_non_null_sql(exprs: list[str]) -> str:
    """Build SQL that sums the non-null expressions, or returns null if all are null."""
    return f"if(coalesce({', '.join(exprs)}) is null, null, {' + '.join(f'coalesce({expr}, 0)' for expr in exprs)})"


def _add(left: Column, right: Column) -> Column:
    return left + right
