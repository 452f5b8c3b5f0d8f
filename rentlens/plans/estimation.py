"""Forecast future rents and impute suppressed rents.

Both models are additive in log rent and fitted with grouped aggregations, so the per-suburb and
per-series parameters are never collected on a single machine. Outliers relative to the series
median, such as data entry errors, are excluded from the fit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.periods import Quarter, quarter_label_at
from rentlens.operators.joins import null_safe_join
from rentlens.plans.panel import Panel
from rentlens.plans.staging import SEGMENT_KEYS, SERIES_KEYS
from rentlens.sources.storage import materialize

# Rents further than this from the series median, on a log scale, are treated as data errors.
_LOG_OUTLIER_THRESHOLD = 0.7


def forecast_rents(
    panel: Panel,
    origins: Sequence[str] | None = None,
    horizon: int = 4,
    min_quarters: int = 4,
    decay: float = 0.85,
    shrinkage: float = 50.0,
) -> DataFrame:
    """Forecast each series from each origin, by default a year ago (for backtesting) and the latest quarter.

    Each series is modelled as a linear trend through its recent level, with weights decreasing by a factor
    of `decay` per quarter of age. The slope is pooled by suburb and regularised towards the market slope
    by `shrinkage`. Data after an origin never leaks into that origin's fit.
    """
    last = len(panel.quarters) - 1
    positions = (
        [panel.quarters.index(Quarter.from_label(o)) for o in origins]
        if origins
        else [last - horizon, last]
    )
    series = (
        panel.series.select(*SERIES_KEYS, "median_rent_series")
        .withColumn("start", F.explode(F.lit([i for i in positions if i >= 0])))
        .withColumn("past", F.slice("median_rent_series", 1, F.col("start") + 1))
        .withColumn("known", F.array_compact("past"))
        .withColumn(
            "last_rent",
            F.when(
                F.size("known") >= min_quarters, F.try_element_at("known", F.lit(-1))
            ),
        )
    )

    def add_point(acc: Column, point: Column) -> Column:
        x, y = point["x"], point["y"]
        terms = [
            F.pow(F.lit(decay), -x) * term for term in (F.lit(1.0), x, y, x * x, x * y)
        ]
        return F.when(y.isNull(), acc).otherwise(
            F.array(*(acc[i] + term for i, term in enumerate(terms)))
        )

    points = F.transform(
        "logs",
        lambda log_rent, i: F.struct(
            (i - F.col("start")).alias("x"), log_rent.alias("y")
        ),
    )
    weight, x, y, xx, xy = (F.col("sums")[i] for i in range(5))
    fits = _with_log_rents(series, "past").withColumn(
        "sums", F.aggregate(points, F.array_repeat(F.lit(0.0), 5), add_point)
    )
    mean_x = F.try_divide(x, weight)
    mean_y = F.try_divide(y, weight)
    moments = {
        "mean_x": mean_x,
        "mean_y": mean_y,
        "sxx": xx - x * mean_x,
        "sxy": xy - x * mean_y,
    }
    fits = fits.withColumns(moments).select(
        *SERIES_KEYS, "median_rent_series", "start", "last_rent", *moments
    )
    fits = materialize(fits, "trends").dropna(subset="last_rent")

    suburb_sums = fits.groupBy("start", "suburb").agg(
        F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy")
    )
    market_slopes = suburb_sums.groupBy("start").agg(
        (F.sum("sxy") / (F.sum("sxx") + 1e-6)).alias("market_slope")
    )
    slope = (F.col("sxy") + shrinkage * F.col("market_slope")) / (
        F.col("sxx") + shrinkage
    )
    slopes = suburb_sums.join(F.broadcast(market_slopes), "start").select(
        "start", "suburb", slope.alias("slope")
    )

    calendar = panel.quarters[0].through(panel.quarters[-1].plus(horizon))
    target_position = F.col("start") + F.col("ahead")
    return (
        fits.join(slopes, ["start", "suburb"])
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            quarter_label_at(calendar, F.col("start")).alias("origin"),
            *SERIES_KEYS,
            quarter_label_at(calendar, target_position).alias("quarter"),
            "last_rent",
            F.get("median_rent_series", target_position).alias("actual_rent"),
            F.exp(
                F.col("mean_y") + F.col("slope") * (F.col("ahead") - F.col("mean_x"))
            ).alias("forecast_rent"),
        )
    )


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of the forecasts and a last-known-rent baseline."""
    return _median_absolute_errors(
        forecasts,
        "actual_rent",
        model_error="forecast_rent",
        baseline_error="last_rent",
    )


def estimate_suppressed(
    panel: Panel, folds: int = 5, shrinkage: float = 0.5
) -> DataFrame:
    """Return an estimated_rent and a role ('train', 'test' or 'suppressed') for every detailed panel row.

    Log rent is the sum of a market-wide quarter effect, a segment effect, a suburb level and trend, and a
    series effect regularised towards zero by `shrinkage`. One in every `folds` rents is deterministically
    held out as the test set before any fitting.
    """
    panel = panel.detailed()
    fold_offsets = F.lit([quarter.year + quarter.number for quarter in panel.quarters])

    def is_holdout(position: Column) -> Column:
        bedroom_offset = F.coalesce("bedrooms", F.lit(0)) % folds
        return (
            F.length("suburb") + F.get(fold_offsets, position) + bedroom_offset
        ) % folds == 0

    training_rents = F.transform(
        "median_rent_series", lambda rent, i: F.when(~is_holdout(i), rent)
    )
    series = _with_log_rents(
        panel.series.withColumn("training", training_rents), "training"
    )
    series = materialize(
        series.select(*SERIES_KEYS, "median_rent_series", "logs", "typical"), "training"
    )

    # Quarter effect: the mean deviation of log rents from their series medians in each quarter.
    points = series.select(
        *SERIES_KEYS, "typical", F.posexplode("logs").alias("position", "log")
    ).dropna(subset="log")
    deviations = dict(
        points.groupBy("position").agg(F.avg(F.col("log") - F.col("typical"))).collect()
    )
    nearest_positions = [
        min(deviations, key=lambda pos: abs(pos - i), default=None)
        for i in range(len(panel.quarters))
    ]
    quarter_effect = F.get(
        F.lit([deviations.get(pos, 0.0) for pos in nearest_positions]),
        F.col("position"),
    )

    x = F.col("position")
    y = F.col("log") - quarter_effect
    count = F.count("*")
    levels = points.groupBy(*SERIES_KEYS).agg(
        count.alias("seen"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("level"),
        (F.var_pop(x) * count).alias("sxx"),
        (F.covar_pop(x, y) * count).alias("sxy"),
    )
    levels = materialize(levels, "levels")
    segment_effects, suburb_effects = _fit_segment_and_suburb_effects(levels)

    global_mean = levels.select(F.avg("level")).scalar()
    prior = F.coalesce("segment_effect", global_mean) + F.coalesce(
        "suburb_effect", F.lit(0.0)
    )
    series_effect = (
        (F.col("level") - prior) * F.col("seen") / (F.col("seen") + shrinkage)
    )
    trend = F.col("suburb_slope") * (x - F.coalesce("mean_x", "suburb_x"))
    estimate = F.exp(
        prior
        + F.coalesce(series_effect, F.lit(0.0))
        + F.coalesce(trend, F.lit(0.0))
        + quarter_effect
    )
    role = (
        F.when(F.col("median_rent").isNull(), "suppressed")
        .when(is_holdout(x), "test")
        .otherwise("train")
    )
    fitted = null_safe_join(
        null_safe_join(series, levels, SERIES_KEYS, "left"),
        segment_effects,
        SEGMENT_KEYS,
        "left",
    )
    df = Panel(fitted.join(suburb_effects, "suburb", "left"), panel.quarters).long()
    return df.select(
        *SERIES_KEYS,
        "quarter",
        role.alias("role"),
        "median_rent",
        estimate.alias("estimated_rent"),
    )


def holdout_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the median absolute test errors of the model and a quarterly segment-mean baseline."""
    group_keys = [*SEGMENT_KEYS, "quarter"]
    means = (
        estimates.filter(F.col("role") == "train")
        .groupBy(*group_keys)
        .agg(F.avg("median_rent").alias("mean_rent"))
    )
    test_df = null_safe_join(
        estimates.filter(F.col("role") == "test"), means, group_keys
    )
    return _median_absolute_errors(
        test_df, "median_rent", model_error="estimated_rent", baseline_error="mean_rent"
    )


def _fit_segment_and_suburb_effects(
    levels: DataFrame, trend_shrinkage: float = 200.0
) -> tuple[DataFrame, DataFrame]:
    """Decompose series levels into dwelling segment effects and residual suburb effects."""

    def weighted_avg(value: Column) -> Column:
        return F.sum(value * F.col("seen")) / F.sum("seen")

    segments = materialize(
        levels.groupBy(*SEGMENT_KEYS).agg(
            weighted_avg(F.col("level")).alias("segment_effect")
        ),
        "segments",
    )
    suburbs = (
        null_safe_join(levels, segments, SEGMENT_KEYS)
        .groupBy("suburb")
        .agg(
            weighted_avg(F.col("level") - F.col("segment_effect")).alias(
                "suburb_effect"
            ),
            weighted_avg(F.col("mean_x")).alias("suburb_x"),
            (F.sum("sxy") / (F.sum("sxx") + trend_shrinkage)).alias("suburb_slope"),
        )
    )
    return segments, suburbs


def _with_log_rents(series: DataFrame, rents_col: str) -> DataFrame:
    """Add `typical` (the log of the array's lower median rent) and `logs` (log rents with outliers set to null)."""
    sorted_rents = F.col("ordered")
    lower_median = F.get(sorted_rents, F.shiftright(F.size(sorted_rents) - 1, 1))
    cleaned_log_rents = F.zip_with(
        rents_col,
        F.array_repeat(F.col("typical"), F.size(rents_col)),
        lambda rent, log_median: F.when(
            F.abs(F.log(rent) - log_median) <= _LOG_OUTLIER_THRESHOLD, F.log(rent)
        ),
    )
    return (
        series.withColumn("ordered", F.sort_array(F.array_compact(rents_col)))
        .withColumn("typical", F.log(lower_median))
        .withColumn("logs", cleaned_log_rents)
    )


def _median_absolute_errors(
    df: DataFrame, actual_col: str, **estimates: str
) -> DataFrame:
    errors = (
        F.percentile_approx(F.abs(F.col(c) - F.col(actual_col)), 0.5).alias(name)
        for name, c in estimates.items()
    )
    return df.filter(F.col(actual_col).isNotNull()).agg(
        F.count("*").alias("tested_rows"), *errors
    )
