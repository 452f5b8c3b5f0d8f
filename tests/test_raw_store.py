"""Test reads from the raw store."""

from rentlens.plans.load import RawStore
from tests.compare import assert_same_rows
from tests.samples import parquet_bytes


def test_read_broadcasts_file_list_instead_of_data(spark, tmp_path, capsys):
    store = RawStore(spark, str(tmp_path / "store"))
    dataset_path = tmp_path / "raw/raw_suburbs.parquet"
    dataset_path.parent.mkdir()
    for num_rows in (4_000, 5_000):
        values = [float(i) for i in range(num_rows)]
        dataset_path.write_bytes(
            parquet_bytes(
                suburb_name=list(map(str, values)), longitude=values, latitude=values
            )
        )
        store.load_datasets(str(dataset_path.parent))
    raw = store.raw_tables()
    loads = sorted(store.ledger().select("snapshot_ts", "rows_loaded").collect())
    for df, expected in (
        (raw.current("raw_suburbs"), loads[1:]),
        (raw.history("raw_suburbs"), loads),
    ):
        df.explain()
        plan = capsys.readouterr().out
        assert "BuildRight" in plan and "BuildLeft" not in plan
        assert_same_rows(df.groupBy("snapshot_ts").count(), expected)
