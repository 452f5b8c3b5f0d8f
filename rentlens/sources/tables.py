"""The five raw tables that every model is built from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from rentlens.errors import StepsFailedError
from rentlens.functions.periods import Quarter
from rentlens.operators.columns import require_columns
from rentlens.operators.snapshots import (
    get_latest_snapshot,
    list_release_times,
    get_snapshot_at,
)
from rentlens.session import run_concurrently
from rentlens.sources.feeds import OCCUPATION_FIELDS
from rentlens.sources.sheets import BOND_LAYOUT

# Maps each of the three bond sheets to the measure it contains.
SHEET_MEASURES = {
    "sub_rents": "median_rent",
    "sub_all_bonds": "total_bonds",
    "sub_new_bonds": "new_bonds",
}

# Columns the models require besides snapshot_ts. Quarter columns and additional year columns are discovered by name.
REQUIRED_COLUMNS = {
    **dict.fromkeys(SHEET_MEASURES, ("suburb", "dwelling")),
    "raw_suburbs": ("suburb_name", "longitude", "latitude"),
    "raw_occupations": tuple(name for name in OCCUPATION_FIELDS if name != "sa3_name"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class RawTables:
    """Resolves raw table names to DataFrames, for example `RawTables(spark.table)`.

    Every load appends a full snapshot, so models read only the `current` one: the latest, unless
    `load_current` overrides it. It is pinned on first use, so all models in a run see the same data.
    The bond sheets must have a column for each of `quarters`.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        load_current: Callable[[str], DataFrame] | None = None,
        quarters: Sequence[Quarter] = BOND_LAYOUT.quarters,
    ):
        def load_and_validate(name: str) -> DataFrame:
            df = load_table(name)
            quarter_cols = [
                quarter.column for quarter in quarters if name in SHEET_MEASURES
            ]
            require_columns(
                df, (*REQUIRED_COLUMNS[name], *quarter_cols, "snapshot_ts"), name
            )
            return df

        def load_snapshot(name: str) -> DataFrame:
            df = self._table(name)
            return load_current(name) if load_current else get_latest_snapshot(df)

        self._table = cache(load_and_validate)
        self._snapshot = cache(load_snapshot)
        self._releases = cache(lambda name: list_release_times(self._table(name)))

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(lambda name: read_table(spark, data_dir, name))

    def as_of(self, cutoff: datetime) -> RawTables:
        """Return a point-in-time view of the tables. A table with no snapshot at or before `cutoff` is empty."""

        def load_snapshot_at_cutoff(name: str) -> DataFrame:
            return get_snapshot_at(
                self._table(name),
                max((ts for ts in self.releases(name) if ts <= cutoff), default=None),
            )

        return RawTables(self._table, load_snapshot_at_cutoff, quarters=())

    def pin(self, *names: str) -> None:
        """Resolve the current snapshots of several tables concurrently, instead of lazily on first use."""
        spark = self._table(names[0]).sparkSession
        try:
            run_concurrently(
                spark, {name: partial(self.current, name) for name in names}
            )
        except StepsFailedError as error:
            raise error.__cause__ from None

    def history(self, name: str) -> DataFrame:
        """Return all snapshots of a table. Raise SchemaError if a required column is missing."""
        return self._table(name)

    def current(self, name: str) -> DataFrame:
        return self._snapshot(name)

    def releases(self, name: str) -> list[datetime]:
        """Return a table's snapshot timestamps, oldest first."""
        return self._releases(name)
