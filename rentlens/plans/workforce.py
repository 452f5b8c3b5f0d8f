"""Analysis of residents' occupations. `staged` is the staged occupations table; duplicate rows are all counted.

Worker counts are pre-aggregated before any window or join by region, so a large region shuffles only its totals,
and a window partition never has more rows than there are occupation codes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.columns import filter_by_values, union_all
from rentlens.operators.partitioning import compute_num_partitions
from rentlens.operators.ranking import with_share_and_rank
from rentlens.plans.staging import projection_years, unpivot_years
from rentlens.sources.storage import materialize

CURRENT_YEAR = 2026
GROUP_CODE = "occupation_group_code"
DETAIL_CODE = "occupation_detail_code"


def sum_workers_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum projected workers by `keys` into `workers`, excluding rows with a null key or count."""
    valid_df = df.dropna(subset=[*keys, "projected_workers"])
    return valid_df.groupBy(*keys).agg(F.sum("projected_workers").alias("workers"))


def filter_employed(staged: DataFrame, year: int) -> DataFrame:
    """Return the rows for `year` with at least one worker."""
    return staged.filter((F.col("year") == year) & (F.col("projected_workers") > 0))


def top_groups(
    fact: DataFrame,
    occupations: DataFrame,
    year: int = CURRENT_YEAR,
    max_rank: int = 3,
    areas: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top occupation groups per area with their shares; ties share a rank."""
    filtered = filter_by_values(fact.filter(F.col("year") == year), "sa2_area", areas)
    with_groups = filtered.join(
        _deduplicate_names(occupations, DETAIL_CODE, "occupation_group"), DETAIL_CODE
    )
    totals = sum_workers_by(with_groups, "sa2_area", "occupation_group")
    return with_share_and_rank(totals, ["sa2_area"], "workers", "group_rank").filter(
        F.col("group_rank") <= max_rank
    )


def top_region_details(
    fact: DataFrame, occupations: DataFrame, geography: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the top detailed occupations per region and year with their shares; ties share a rank."""
    with_regions = fact.join(
        _deduplicate_names(geography, "sa2_area", "sa4_area"), "sa2_area"
    )
    totals = sum_workers_by(with_regions, "sa4_area", "year", DETAIL_CODE)
    return (
        with_share_and_rank(totals, ["sa4_area", "year"], "workers", "detail_rank")
        .filter(F.col("detail_rank") <= max_rank)
        .join(
            _deduplicate_names(occupations, DETAIL_CODE, "occupation_detail"),
            DETAIL_CODE,
            "left",
        )
        .select(
            "sa4_area",
            "year",
            DETAIL_CODE,
            "occupation_detail",
            "workers",
            "share",
            "detail_rank",
        )
    )


def rollup(cleaned: DataFrame) -> DataFrame:
    """Aggregate workers per year at all nine combinations of geography and occupation level, for drill-down.

    Takes the wide output of `clean_occupations`, so all years are aggregated in one pass. The grouping keys are nearly
    unique, so rows are repartitioned by area before aggregation, with a partition count that scales with the input.
    Each task then holds only its own areas' totals, and the coarser levels are aggregated from those.
    """
    geo_keys = ["sa4_area", "sa2_area"]
    occupation_keys = [GROUP_CODE, DETAIL_CODE]
    years = projection_years(cleaned.columns)
    null_flags = {
        f"missing_{year}": F.isnull(f"sc2_{year}").cast("bigint") for year in years
    }
    sums = [
        F.sum(name).alias(name)
        for name in (*(f"sc2_{year}" for year in years), *null_flags)
    ]

    def roll_up_occupations(df: DataFrame, *keys: str) -> DataFrame:
        level = F.col("occupation_level")
        keep_conditions = {GROUP_CODE: level != "all", DETAIL_CODE: level == "detail"}
        return (
            df.withColumn(
                "occupation_level", F.explode(F.lit(["detail", "group", "all"]))
            )
            .withColumns(
                {
                    code: F.when(condition, F.col(code))
                    for code, condition in keep_conditions.items()
                }
            )
            .groupBy(*keys, "occupation_level", *occupation_keys)
            .agg(*sums)
        )

    repartitioned = cleaned.repartition(
        compute_num_partitions(cleaned), *geo_keys
    ).withColumns(null_flags)
    areas = repartitioned.groupBy(*geo_keys, *occupation_keys).agg(*sums)
    geo_rollup = areas.groupingSets(
        [["sa4_area", *occupation_keys], occupation_keys], "sa4_area", *occupation_keys
    ).agg(
        F.when(F.grouping("sa4_area") == 0, "region")
        .otherwise("all")
        .alias("place_level"),
        *sums,
    )
    by_area = roll_up_occupations(areas, *geo_keys).withColumn(
        "place_level", F.lit("area")
    )
    totals = union_all(
        [by_area, roll_up_occupations(geo_rollup, "place_level", "sa4_area")]
    )
    return unpivot_years(totals, workers="sc2", missing_counts="missing").select(
        "year",
        "place_level",
        "occupation_level",
        *geo_keys,
        *occupation_keys,
        "workers",
        "missing_counts",
    )


def projected_growth(
    staged: DataFrame, start: int = 2021, end: int = 2036
) -> DataFrame:
    """Compute each occupation's projected growth per region, using only areas that have a count in both years."""
    start_col = f"workers_{start}"
    end_col = f"workers_{end}"
    per_area = (
        staged.dropna(subset=["sa4_area", "sa2_area", DETAIL_CODE, "projected_workers"])
        .groupBy("sa4_area", DETAIL_CODE, "sa2_area")
        .agg(
            *(
                F.expr(f"sum(if(year = {y}, projected_workers, null)) as workers_{y}")
                for y in (start, end)
            )
        )
        .dropna(subset=[start_col, end_col])
    )
    annual_rate = 100 * (F.pow(F.try_divide(end_col, start_col), 1 / (end - start)) - 1)
    return (
        per_area.groupBy("sa4_area", DETAIL_CODE)
        .agg(
            F.count("*").alias("areas"),
            F.sum(start_col).alias(start_col),
            F.sum(end_col).alias(end_col),
        )
        .withColumn("growth", F.col(end_col) - F.col(start_col))
        .withColumn(
            "annual_growth_pct",
            F.when((F.col(start_col) > 0) & (F.col(end_col) > 0), annual_rate),
        )
        .withColumn(
            "growth_rank",
            F.rank().over(Window.partitionBy("sa4_area").orderBy(F.desc("growth"))),
        )
    )


def location_quotients(staged: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Compute location quotients: each group's area share divided by its regional share and by its overall share."""
    totals = sum_workers_by(
        filter_employed(staged, year), "sa4_area", "sa2_area", GROUP_CODE
    )
    areas = materialize(
        totals.withColumn("area_share", _share_within("sa4_area", "sa2_area")),
        "area-shares",
    )
    workers = F.sum("workers").alias("workers")
    regional = areas.groupBy("sa4_area", GROUP_CODE).agg(workers)
    regional = materialize(
        regional.withColumn("region_share", _share_within("sa4_area")), "region-shares"
    )
    overall = regional.groupBy(GROUP_CODE).agg(workers)
    overall = overall.select(
        GROUP_CODE,
        (F.col("workers") / overall.select(workers).scalar()).alias("overall_share"),
    )
    shares = regional.drop("workers").join(overall, GROUP_CODE)
    return areas.join(shares, ["sa4_area", GROUP_CODE]).select(
        *areas.columns,
        (F.col("area_share") / F.col("region_share")).alias("region_quotient"),
        (F.col("area_share") / F.col("overall_share")).alias("overall_quotient"),
    )


def _share_within(*keys: str) -> Column:
    return F.col("workers") / F.sum("workers").over(Window.partitionBy(*keys))


def _deduplicate_names(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Return one name per key, so that duplicate dimension rows cannot double-count facts.

    The result is materialized so that it is broadcast if and only if its actual size is small enough.
    """
    return materialize(
        dimension.dropna(subset=[key, name]).groupBy(key).agg(F.min(name).alias(name)),
        "names",
    )
