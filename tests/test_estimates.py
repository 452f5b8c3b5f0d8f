"""Tests that validate approximations and model outputs against exact results and holdout data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.operators import similarity
from rentlens.plans import estimation, profiles
from rentlens.plans.panel import Panel
from rentlens.plans.staging import SEGMENT_KEYS, SERIES_KEYS
from rentlens.queries import assurance, housing, models, occupations
from rentlens.sources.tables import RawTables
from tests.compare import assert_same_rows, connect, collect_rows
from tests.samples import (
    JANUARY,
    QUARTERS,
    suburb_row,
    occupation_row,
    series,
    write_tables,
)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    """Write a small dataset with many identical areas and rent series that are short, empty or have a 10x outlier."""
    occupation_rows = [
        occupation_row("R", f"Twin {name}", "011", None, "5") for name in "abcdefghij"
    ]
    occupation_rows += [
        occupation_row("R", "Mixed", "011", None, "5"),
        occupation_row("R", "Mixed", "021", None, "5"),
    ] * 2
    occupation_rows += [
        occupation_row("R", None, "011", None, "5"),
        occupation_row("R", "Idle", "021", None, "0"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        raw_occupations=occupation_rows,
        raw_suburbs=[suburb_row("ELDA"), suburb_row("KELVA")],
        sub_rents=[
            series("Elda", "Flat", every=400, dec_2024=4000),
            series("Elda", "Flat 1", **dict.fromkeys(QUARTERS[-4:], 300)),
            series("Kelva", "House 3"),
            series("", "", JANUARY),
            series(None, None),
        ],
    )


@pytest.fixture(params=["data_dir", "small_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def worker_matrix(spark, folder: str, code_column: str) -> pd.DataFrame:
    staged_pdf = (
        models.stg_occupations(spark, folder)
        .where("year = 2026 AND projected_workers > 0")
        .toPandas()
    )
    return staged_pdf.pivot_table(
        "projected_workers", "sa2_area", code_column, "sum", fill_value=0
    )


def test_rent_quantiles_are_within_one_percent_rank_error(spark, folder):
    rents_by_group = {}
    for row in (
        models.housing_panel(spark, folder).dropna(subset="median_rent").collect()
    ):
        rents_by_group.setdefault(
            (row.dwelling_type, row.bedrooms, row.quarter), []
        ).append(row.median_rent)
    quantile_rows = housing.approx_rent_quantiles(spark, folder).collect()
    assert len(quantile_rows) == len(rents_by_group)
    for quantile_row in quantile_rows:
        rents = sorted(rents_by_group[quantile_row[:3]])
        assert quantile_row.suburbs == len(rents)
        for probability, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), quantile_row[4:]):
            rank_errors = [
                abs(rank - probability * len(rents))
                for rank, rent in enumerate(rents, 1)
                if rent == value
            ]
            assert min(rank_errors) <= 0.01 * len(rents) + 1


def test_snapshot_coverage_is_within_five_percent(spark, folder):
    with connect(folder) as connection:
        for row in assurance.approx_snapshot_coverage(spark, folder).collect():
            area_column, category_column = (
                ("sa2_name", "code_2")
                if row.table_name == "raw_occupations"
                else ("suburb", "dwelling")
            )
            query = f"SELECT count(*), count(DISTINCT {area_column}), count(DISTINCT {area_column} || '|' || {category_column})"
            query += f" FROM {row.table_name}"
            snapshot_counts, cumulative_counts = (
                connection.sql(
                    f"{query} WHERE snapshot_ts {operator} '{row.snapshot_ts}'"
                ).fetchall()[0]
                for operator in ("=", "<=")
            )
            assert row.row_count == snapshot_counts[0]
            assert row[3:] == pytest.approx(
                (*snapshot_counts[1:], *cumulative_counts[1:]), rel=0.05
            )


@pytest.mark.parametrize("block_size", [2000, 8])
def test_similar_areas_approximate_brute_force_search(
    spark, folder, monkeypatch, block_size
):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", block_size)
    matrix = worker_matrix(spark, folder, "occupation_detail_code")
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    neighbours = occupations.similar_workforce_areas(spark, folder).collect()
    assert sorted((row.sa2_area, row.place) for row in neighbours) == [
        (area, rank) for area in unit_vectors.index for rank in range(1, 6)
    ]
    assert len(
        {
            (row.sa2_area, row.similar_area)
            for row in neighbours
            if row.sa2_area != row.similar_area
        }
    ) == len(neighbours)
    exact_scores = {
        area: np.sort(cosines[area].drop(area))[::-1] for area in unit_vectors.index
    }
    assert all(
        abs(row.similarity - cosines.at[row.sa2_area, row.similar_area]) < 1e-9
        for row in neighbours
    )
    assert (
        np.mean(
            [
                row.similarity >= exact_scores[row.sa2_area][row.place - 1] - 0.005
                for row in neighbours
            ]
        )
        >= 0.98
    )


def make_staged_occupations(spark, counts: np.ndarray):
    """Build staged occupations from a count matrix with one area per row and one code and group per column."""
    areas, codes = np.nonzero(counts)
    code_columns = dict.fromkeys(
        ("occupation_detail_code", "occupation_group_code"), codes.astype(str)
    )
    columns = {
        "sa2_area": areas.astype(str),
        **code_columns,
        "projected_workers": counts[areas, codes],
    }
    return spark.createDataFrame(pa.table(columns)).withColumn("year", F.lit(2026))


@pytest.mark.parametrize("areas, codes", [(10_000, 56), (12, 5000)])
def test_similar_areas_are_accurate_on_random_profiles(spark, areas, codes):
    counts = np.random.default_rng(1).integers(1, 200, (areas, codes))
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    exact_scores = np.concatenate(
        [
            np.sort(chunk @ unit_vectors.T)[:, ::-1][:, :6].copy()
            for chunk in np.array_split(unit_vectors, 10)
        ]
    )
    neighbours_pdf = profiles.similar_areas(
        make_staged_occupations(spark, counts)
    ).toPandas()
    assert len(neighbours_pdf) == 5 * areas
    assert (
        np.mean(
            neighbours_pdf.similarity
            >= exact_scores[neighbours_pdf.sa2_area.astype(int), neighbours_pdf.place]
            - 0.005
        )
        >= 0.95
    )


@pytest.mark.parametrize("fitted", [6, 4])
def test_six_imbalanced_profiles_produce_six_clusters(spark, monkeypatch, fitted):
    k_means = profiles._k_means
    monkeypatch.setattr(
        profiles,
        "_k_means",
        lambda rows, total, _, starts: k_means(rows, total, fitted, starts),
    )
    sizes = [1000, 1000, 300, 30, 3, 1]
    first_group_counts = np.repeat([900, 100, 800, 880, 895, 899], sizes)
    clusters_df = profiles.cluster_areas(
        make_staged_occupations(
            spark, np.stack([first_group_counts, 1000 - first_group_counts], axis=1)
        ),
        starts=1,
    ).areas
    assert_same_rows(
        clusters_df.groupBy("cluster", "cluster_size").count().drop("cluster"),
        list(zip(sizes, sizes)),
    )


def test_clusters_are_compact_and_deterministic(spark, folder):
    matrix = worker_matrix(spark, folder, "occupation_group_code")
    shares = matrix.div(matrix.sum(axis=1), axis=0)
    clusters_pdf = (
        occupations.workforce_clusters(spark, folder)
        .toPandas()
        .set_index("sa2_area")
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(shares.index)
    centroids = shares.groupby(clusters_pdf.cluster).mean()
    distances = pd.DataFrame(
        {
            c: np.linalg.norm(shares - centroid, axis=1)
            for c, centroid in centroids.iterrows()
        }
    )
    assigned_distances = np.linalg.norm(
        shares.to_numpy() - centroids.loc[clusters_pdf.cluster].to_numpy(), axis=1
    )
    assert len(centroids) == min(6, len(shares.drop_duplicates()))
    assert np.allclose(clusters_pdf.distance, assigned_distances)
    assert (
        clusters_pdf.cluster_size
        == clusters_pdf.groupby("cluster").cluster.transform("size")
    ).all()
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    rerun_df = occupations.workforce_clusters(spark, folder).select(
        "sa2_area", "cluster"
    )
    assert_same_rows(rerun_df, list(clusters_pdf.cluster.items()))


def test_forecast_covers_every_series_with_enough_history(spark, folder):
    history = {}
    for row in models.housing_panel(spark, folder).orderBy("quarter").collect():
        history.setdefault(row[:3], []).append(row.median_rent)
    labels = [
        f"{year}-Q{quarter}" for year in range(2021, 2028) for quarter in (1, 2, 3, 4)
    ]
    expected = [
        (
            labels[origin],
            *key,
            labels[target],
            observed[-1],
            rents[target] if target < len(rents) else None,
        )
        for key, rents in history.items()
        for origin in (16, 20)
        if len(observed := [rent for rent in rents[: origin + 1] if rent]) >= 4
        for target in range(origin + 1, origin + 5)
    ]
    forecasts_df = housing.rent_forecast(spark, folder)
    assert_same_rows(
        forecasts_df.where("forecast_rent BETWEEN 1 AND 1e6").drop("forecast_rent"),
        expected,
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, data_dir):
    panel = Panel.from_raw(RawTables.in_folder(spark, data_dir)).stored("median_rent")
    forecasts_df = estimation.forecast_rents(panel, ["2025-Q1"])
    backtest_pdf = forecasts_df.dropna(subset="actual_rent").toPandas()
    model_error, baseline_error = (
        (backtest_pdf[column] - backtest_pdf.actual_rent).abs().median()
        for column in ("forecast_rent", "last_rent")
    )
    assert model_error <= 0.8 * baseline_error
    assert estimation.backtest_errors(forecasts_df).first()[1:] == pytest.approx(
        (model_error, baseline_error), rel=0.03
    )

    perturbed_rents = F.transform(
        "median_rent_series", lambda rent, index: F.when(index <= 16, rent).otherwise(7)
    )
    perturbed_panel = Panel(
        panel.series.withColumn("median_rent_series", perturbed_rents), panel.quarters
    )
    rerun_df = estimation.forecast_rents(perturbed_panel).where("origin = '2025-Q1'")
    assert_same_rows(
        rerun_df.drop("actual_rent"), collect_rows(forecasts_df.drop("actual_rent"))
    )


def test_estimates_are_robust_to_outliers(spark, small_dir):
    flat_filter = "suburb = 'Elda' AND bedrooms IS NULL"
    forecasts_df = (
        housing.rent_forecast(spark, small_dir)
        .where(flat_filter)
        .select("forecast_rent")
    )
    estimates_df = housing.suppressed_rent_model(spark, small_dir)
    for (value,) in forecasts_df.union(
        estimates_df.where(flat_filter).select("estimated_rent")
    ).collect():
        assert value == pytest.approx(400, rel=0.01)
    assert (
        estimates_df.where(
            "suburb = 'Kelva' AND estimated_rent BETWEEN 300 AND 400"
        ).count()
        == 21
    )


def test_suppressed_rent_model_beats_segment_mean_without_data_leakage(spark, data_dir):
    panel = Panel.from_raw(RawTables.in_folder(spark, data_dir)).stored()
    panel_pdf = panel.detailed().rows().fillna({"bedrooms": 0}).toPandas()
    is_holdout = (
        panel_pdf.suburb.str.len()
        + panel_pdf.year
        + panel_pdf.quarter.str[-1].astype(int)
        + panel_pdf.bedrooms
    ) % 5 == 0
    segment_means = (
        panel_pdf[~is_holdout]
        .groupby([*SEGMENT_KEYS, "quarter"])
        .median_rent.mean()
        .rename("mean_rent")
    )
    estimates_df = housing.suppressed_rent_model(spark, data_dir)
    estimates_pdf = estimates_df.fillna({"bedrooms": 0}).toPandas()
    has_rent = panel_pdf.median_rent.notna()
    assert estimates_pdf.role.value_counts().to_dict() == {
        "test": (is_holdout & has_rent).sum(),
        "suppressed": (~has_rent).sum(),
    }
    assert (
        np.isfinite(estimates_pdf.estimated_rent) & (estimates_pdf.estimated_rent > 0)
    ).all()
    holdout_pdf = (
        estimates_pdf[estimates_pdf.role == "test"]
        .join(segment_means, on=[*SEGMENT_KEYS, "quarter"])
        .dropna(subset="mean_rent")
    )
    model_error, baseline_error = (
        (holdout_pdf[column] - holdout_pdf.median_rent).abs().median()
        for column in ("estimated_rent", "mean_rent")
    )
    assert model_error <= 0.6 * baseline_error

    non_training_filter = "(length(suburb) + 2021 + at div 4 + at % 4 + 1 + coalesce(bedrooms, 0)) % 5 = 0"
    non_training_filter += " or dwelling_type = 'All Dwellings'"
    perturbed_rents = F.expr(
        f"transform(median_rent_series, (rent, at) -> if({non_training_filter}, rent + 100, rent))"
    )
    perturbed_panel = Panel(
        panel.series.withColumn("median_rent_series", perturbed_rents), panel.quarters
    )
    rerun_df = estimation.estimate_suppressed(perturbed_panel)
    columns = [*SERIES_KEYS, "quarter", "estimated_rent"]
    assert_same_rows(
        rerun_df.where("role != 'train'").select(*columns),
        collect_rows(estimates_df.select(*columns)),
    )
