"""Test physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.periods import Quarter
from rentlens.plans import marts, nearby, staging
from rentlens.plans.panel import Panel
from rentlens.queries import assurance, housing, occupations
from rentlens.sources import sheets
from rentlens.sources.landing import list_landing, open_files, report_rejected
from rentlens.sources.tables import RawTables
from tests.compare import assert_same_rows
from tests.samples import (
    write_landing_file,
    suburb_row,
    raw_tables,
    series,
    write_tables,
)

# Simulate large data: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def as_if_huge(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_DATA_CONF}
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_plan(df: DataFrame, capsys) -> str:
    digest_df = df.agg(F.max(F.xxhash64(*df.columns)))
    digest_df.collect()
    return get_plan(digest_df, capsys).split("== Initial Plan ==")[0]


def test_single_quarter_queries_prune_other_quarter_columns(spark, data_dir, capsys):
    for query in (
        housing.rent_vs_market,
        housing.dwelling_mix,
        housing.rent_by_dwelling,
    ):
        scans = "".join(
            re.findall(r"ReadSchema: .*", get_plan(query(spark, data_dir), capsys))
        )
        assert set(re.findall(r"[a-z]{3}_20\d\d", scans)) == {"mar_2026"}


@pytest.mark.parametrize(
    "query",
    [
        housing.rent_vs_market,
        housing.cheaper_nearby_suburbs,
        occupations.occupation_specialisation,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_dir, capsys, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow",
        get_plan(query(spark, data_dir), capsys),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, capsys):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_plan(housing.cheapest_dearest_suburbs(spark, data_dir), capsys),
    )


def test_landing_filter_is_pushed_down_before_opening_files(spark, tmp_path):
    write_landing_file(tmp_path, 1, "old", "a", day=1)
    write_landing_file(tmp_path, 2, "new", "b", day=2)
    files_df = list_landing(spark, str(tmp_path))
    next(tmp_path.glob("*old")).unlink()
    for predicate in ("landed_at >= timestamp_ntz'2026-05-02'", "file_name = 'new'"):
        assert [
            row.file_bytes for row in open_files(files_df.where(predicate)).collect()
        ] == [b"b"]


def test_rejected_files_are_logged_in_order_one_partition_at_a_time(
    spark, tmp_path, caplog, monkeypatch, as_if_huge
):
    # The file names and rejection reasons are synthetic.
    rejected_df = spark.range(20_000).selectExpr(
        "md5(string(id)) as file_name", "'cut off' as problem"
    )
    original_to_local_iterator = type(rejected_df).toLocalIterator
    partition_sizes = []

    def spy_to_local_iterator(df: DataFrame):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_to_local_iterator(df)

    monkeypatch.setattr(type(rejected_df), "toLocalIterator", spy_to_local_iterator)
    report_rejected(rejected_df, "workbooks", str(tmp_path / "rejected files"))
    assert re.findall(r"(\w+) \(cut off\)", caplog.text) == sorted(
        row.file_name for row in rejected_df.collect()
    )
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize(
    "table, splits", [("sub_rents", 3), ("sub_all_bonds", 2), ("sub_new_bonds", 1)]
)
def test_skewed_key_is_split_in_every_fact_join(
    spark, data_dir, capsys, as_if_huge, table, splits
):
    raw = RawTables.in_folder(spark, data_dir)
    unique_suburbs_df = (
        staging.list_entries(raw)
        .where("list_entries = 1")
        .selectExpr("listed_as as suburb")
    )
    suburb_df = (
        marts.housing_fact(raw)
        .where("dwelling_scope = 'All'")
        .join(unique_suburbs_df, "suburb")
        .agg(F.min("suburb"))
    )
    hot_key_df = spark.range(0, 100_000, numPartitions=8).select(
        F.lit(suburb_df.first()[0]).alias("suburb"),
        F.lit("All dwellings").alias("dwelling"),
        F.xxhash64("id").alias("mar_2026"),
        raw.history(table).select(F.max("snapshot_ts")).scalar().alias("snapshot_ts"),
    )
    skewed_tables = {
        table: raw.history(table).unionByName(hot_key_df, allowMissingColumns=True)
    }
    fact = marts.housing_fact(
        RawTables(lambda name: skewed_tables.get(name, raw.history(name)))
    )
    aggs_to_prevent_pruning = F.count("*").alias("count"), *map(F.max, marts.MEASURES)
    assert get_executed_plan(fact, capsys).count("skew=true") >= splits
    rows_per_task = [
        row["count"]
        for row in fact.groupBy(F.spark_partition_id())
        .agg(*aggs_to_prevent_pruning)
        .collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_fact_scans_each_table_once(spark, data_dir, capsys):
    assert (
        get_plan(
            marts.housing_fact(RawTables.in_folder(spark, data_dir)), capsys
        ).count("ReadSchema")
        == 4
    )


def tables_with_duplicate_suburbs(num_copies: int) -> dict:
    sheets = dict.fromkeys(
        ("sub_rents", "sub_all_bonds", "sub_new_bonds"),
        [series("Elda", "Flat 5", every=400)],
    )
    return {"raw_suburbs": [suburb_row("ELDA")] * num_copies, **sheets}


def test_duplicate_suburb_fan_out_is_distributed_across_tasks(
    spark, tmp_path, as_if_huge
):
    fact = marts.housing_fact(
        raw_tables(spark, tmp_path, **tables_with_duplicate_suburbs(30))
    )
    rows_per_task = [
        row["count"] for row in fact.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 21 * 30**4
        and max(rows_per_task) < sum(rows_per_task) / 12
    )


def test_quality_checks_count_duplicates_without_materialising_them(spark, tmp_path):
    folder = write_tables(tmp_path, **tables_with_duplicate_suburbs(1000))
    assert_same_rows(
        assurance.accepted_value_violations(spark, folder),
        [("bedrooms", "5", 21 * 1000**4, 1)],
    )
    violations_df = assurance.housing_grain_violations(spark, folder).select(
        "row_count", "variants", "list_entries"
    )
    assert_same_rows(violations_df, [(1000**4, 1, 1000)] * 21)
    assert (
        assurance.mart_test_report(spark, folder)
        .where("status = 'fail'")
        .first()
        .column_name
        == "bedrooms"
    )


def test_single_large_sheet_is_split_by_skew_join(spark, capsys, as_if_huge):
    cells_df = spark.range(5, 100_000, numPartitions=8).selectExpr(
        "'huge' as file_name",
        "'4 sub-rents' as sheet_name",
        "int(id) as row_no",
        "19 as col_no",
        "if(id = 5, 'Mar 2021', if(id < 9, null, string(id))) as cell_text",
    )
    checkpointed_df = cells_df.checkpoint()
    assert "skew=true" in get_executed_plan(sheets.wide_tables(checkpointed_df), capsys)


def test_colocated_suburbs_avoid_all_pairs_join(spark):
    """An all-pairs join of these suburbs would produce ten billion rows."""
    colocated_df = spark.range(100_000).selectExpr(
        "format_string('%06d', id) as suburb",
        "'All Dwellings' as dwelling_type",
        "bigint(null) as bedrooms",
        "array(if(id % 2 = 0, 400 + id % 4, null)) as median_rent_series",
        "153.0D as longitude",
        "-27.0D as latitude",
    )
    panel = Panel(colocated_df.drop("longitude", "latitude"), (Quarter(2026, 1),))
    locations_df = nearby.locate_suburbs(colocated_df)
    nearest = nearby.nearest_neighbours(locations_df).groupBy("other_suburb")
    assert_same_rows(nearest.count(), [("000000", 99_999), ("000001", 1)])
    cheaper = nearby.cheaper_neighbours(panel, locations_df).groupBy(
        "choice", "neighbour"
    )
    assert_same_rows(
        cheaper.count(),
        [(1, "000000", 25_000), (2, "000004", 25_000), (3, "000008", 25_000)],
    )
    zones = nearby.rent_zones(panel, locations_df).groupBy(
        "zone", "zone_size", "zone_rent"
    )
    assert_same_rows(zones.count(), [("000000", 50_000, 401.0, 50_000)])
    imputed = (
        nearby.fill_from_neighbours(panel, locations_df)
        .where("fill_round > 0")
        .groupBy("estimated_rent", "fill_round")
    )
    assert_same_rows(imputed.count(), [(401.0, 1, 50_000)])


def test_densely_clustered_suburbs_avoid_all_pairs_join(spark):
    """Use a grid of 20,000 suburbs, 3 m apart east-west and 8 m north-south, with one rent per grid column."""
    grid_df = spark.range(20_000).selectExpr(
        "format_string('%06d', id) as suburb",
        "'All Dwellings' as dwelling_type",
        "bigint(null) as bedrooms",
        "array(if(id % 500 = 0, 300L, 400 + id % 500)) as median_rent_series",
        "153.0D + id % 500 * 0.00003D as longitude",
        "-27.0D + (id div 500) * 0.00007D as latitude",
    )
    panel = Panel(grid_df.drop("longitude", "latitude"), (Quarter(2026, 1),))
    locations_df = nearby.locate_suburbs(grid_df)
    id_offsets = nearby.nearest_neighbours(locations_df).groupBy(
        F.expr("int(other_suburb) - int(suburb)")
    )
    assert_same_rows(id_offsets.count(), [(-1, 19_960), (1, 40)])
    assert_same_rows(
        nearby.cheaper_neighbours(panel, locations_df)
        .groupBy("neighbour_rent")
        .count(),
        [(300, 3 * 19_960)],
    )
    assert_same_rows(
        nearby.rent_zones(panel, locations_df).groupBy("zone").count(),
        [("000000", 40), ("000001", 19_960)],
    )
