"""Transform and test: publish the staging views and mart tables, and run the pipeline end to end."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.errors import SchemaError, StepsFailedError
from rentlens.functions.periods import quarter_ordinal
from rentlens.operators.checks import build_check_report
from rentlens.operators.columns import union_all
from rentlens.operators.counting import count_rows, count_series_rows
from rentlens.plans import marts, staging
from rentlens.plans.incremental import HousingFactTable, append_new_quarters
from rentlens.plans.ingest import ingest_all
from rentlens.plans.load import RawStore
from rentlens.plans.quality import failed_rules, mart_rules
from rentlens.session import run_concurrently
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.batches import RefreshableTable, publish
from rentlens.sources.sheets import BOND_LAYOUT, SheetLayout
from rentlens.sources.storage import path_exists, read_text, write_text
from rentlens.sources.tables import REQUIRED_COLUMNS, RawTables

log = logging.getLogger(__name__)

# Each model's upstream staging views. The model is skipped if any of them fails.
VIEWS = {
    "stg_suburbs": (),
    "stg_rents": ("stg_suburbs",),
    "stg_all_bonds": ("stg_suburbs",),
    "stg_new_bonds": ("stg_suburbs",),
    "stg_occupations": (),
}
MARTS = {
    "fct_housing": ("stg_rents", "stg_all_bonds", "stg_new_bonds"),
    "dim_suburbs": ("stg_rents",),
    "fct_occupations": ("stg_occupations",),
    "dim_occupations": ("stg_occupations",),
    "dim_sa_geography": ("stg_occupations",),
}
# Each model's primary measure. Models not listed here have only descriptive attributes.
MODEL_MEASURES = {
    "stg_rents": "median_rent",
    "stg_all_bonds": "total_bonds",
    "stg_new_bonds": "new_bonds",
    "stg_occupations": "projected_workers",
    "fct_housing": "median_rent",
    "fct_occupations": "projected_workers",
}
OCCUPATION_SERIES_KEYS = ["sa2_area", "occupation_detail_code"]


def model_builders(
    raw: RawTables, city: City = DEFAULT_CITY
) -> dict[str, Callable[[], DataFrame]]:
    """Return the builder function for each of the ten models."""
    return {
        "stg_suburbs": partial(staging.stage_suburbs, raw),
        "stg_rents": partial(staging.stage_sheet, raw, "sub_rents", city),
        "stg_all_bonds": partial(staging.stage_sheet, raw, "sub_all_bonds", city),
        "stg_new_bonds": partial(staging.stage_sheet, raw, "sub_new_bonds", city),
        "stg_occupations": partial(staging.stage_occupations, raw, city),
        "fct_housing": partial(marts.housing_fact, raw, city),
        "dim_suburbs": partial(marts.suburb_dimension, raw, city),
        "fct_occupations": partial(marts.occupation_fact, raw, city),
        "dim_occupations": partial(marts.occupation_dimension, raw),
        "dim_sa_geography": partial(marts.geography_dimension, raw, city),
    }


class Warehouse:
    """Marts stored under `root`. After a build, all ten models are available as temp views in the session."""

    def __init__(self, spark: SparkSession, root: str, city: City = DEFAULT_CITY):
        self.spark = spark
        self.root = root
        self.city = city
        self.housing = HousingFactTable(spark, f"{root}/fct_housing")

    def mart(self, name: str) -> DataFrame:
        """Read a stored mart. Works from any session."""
        return self._table(name).read()

    def attach(self, raw: RawTables) -> None:
        """Register the ten models as temp views without rebuilding: staging over `raw`, and marts as last built."""
        builders = model_builders(raw, self.city)
        raw.pin(*REQUIRED_COLUMNS)
        for name in VIEWS:
            builders[name]().createOrReplaceTempView(name)
        for name in MARTS:
            self.mart(name).createOrReplaceTempView(name)

    def build(self, raw: RawTables, full_refresh: bool = False) -> None:
        """Publish the views, rebuild four marts and append the housing fact's new quarters.

        Models downstream of a failure are skipped and the rest are built; StepsFailedError lists the failed and
        skipped models. A mart whose rebuild fails is left unchanged.
        """
        builders = model_builders(raw, self.city)
        published, failures = set(), {}
        for name, dependencies in VIEWS.items():
            if published.issuperset(dependencies):
                try:
                    builders[name]().createOrReplaceTempView(name)
                    published.add(name)
                except (SchemaError, FileNotFoundError, PySparkException) as error:
                    failures[name] = error

        def publish_mart(name: str) -> None:
            if name == "fct_housing":
                append_new_quarters(
                    raw, self.housing, self.city, full_refresh=full_refresh
                )
                mart_df = self.housing.read()
            else:
                mart_df = publish(builders[name](), f"{self.root}/{name}")
            mart_df.createOrReplaceTempView(name)
            published.add(name)

        ready_marts = [
            name
            for name, dependencies in MARTS.items()
            if published.issuperset(dependencies)
        ]
        try:
            run_concurrently(
                self.spark, {name: partial(publish_mart, name) for name in ready_marts}
            )
        except StepsFailedError as error:
            failures |= error.failures
        if failures:
            raise StepsFailedError(
                failures,
                tuple(
                    name for name in builders if name not in published | set(failures)
                ),
            )

    def test(self) -> DataFrame:
        """Evaluate every data quality rule on the stored marts, save the report as `test_report` and return it."""
        report = build_check_report(
            {name: self.mart(name) for name in MARTS}, mart_rules(self.city)
        )
        return log_test_summary(publish(report, f"{self.root}/test_report"))

    def summary(self) -> DataFrame:
        """Return each published relation's kind, row count, distinct row count and measure total."""

        def summarize_relation(name: str) -> DataFrame:
            df = self.spark.table(name)
            if name not in MODEL_MEASURES:
                counts = count_rows(df).withColumn(
                    "measure_total", F.lit(None).cast("double")
                )
            elif "quarter" in df.columns:
                counts = count_series_rows(
                    df,
                    staging.SERIES_KEYS,
                    quarter_ordinal(F.col("quarter")),
                    MODEL_MEASURES[name],
                )
            else:
                counts = count_series_rows(
                    df, OCCUPATION_SERIES_KEYS, F.col("year"), MODEL_MEASURES[name]
                )
            kind = "table" if self._table(name).exists() else "view"
            return counts.select(
                F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "*"
            )

        return union_all(
            run_concurrently(
                self.spark,
                {name: partial(summarize_relation, name) for name in VIEWS | MARTS},
            ).values()
        )

    def _table(self, name: str) -> RefreshableTable:
        return (
            self.housing
            if name == "fct_housing"
            else RefreshableTable(self.spark, f"{self.root}/{name}")
        )


def log_test_summary(report: DataFrame) -> DataFrame:
    """Log the overall pass/fail status of a stored test report and return the report unchanged."""
    failed = failed_rules(report)
    if failed:
        log.warning("Mart tests failed: %s", "; ".join(failed))
    else:
        log.info("Mart tests passed")
    return report


class Project:
    """A directory with the ingested datasets in `raw/`, the raw tables in `store/` and the marts in `marts/`.

    The city settings of the last build are persisted, so another session needs only the project path.
    """

    def __init__(self, spark: SparkSession, root: str, city: City | None = None):
        self.spark = spark
        self.raw_dir = f"{root}/raw"
        self._settings = f"{root}/city.json"
        if city is None and path_exists(spark, self._settings):
            city = City(**json.loads(read_text(spark, self._settings)))
        self.store = RawStore(spark, f"{root}/store")
        self.warehouse = Warehouse(spark, f"{root}/marts", city or DEFAULT_CITY)

    def build(self, full_refresh: bool = False) -> None:
        """Build the models from the loaded raw tables."""
        write_text(self.spark, self._settings, json.dumps(asdict(self.warehouse.city)))
        self.warehouse.build(self.store.raw_tables(), full_refresh)

    def attach(self) -> Warehouse:
        """Register the ten models as temp views. Staging reflects all loads so far; marts reflect their last build."""
        self.warehouse.attach(self.store.raw_tables())
        return self.warehouse


def refresh(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    city: City | None = None,
    strict: bool = False,
    layout: SheetLayout = BOND_LAYOUT,
) -> tuple[Warehouse, DataFrame]:
    """Ingest, load, transform and test the project at `root`; return the warehouse and its test report.

    Every stage is idempotent, so rerunning after an interruption completes the work without duplicate loads.
    With an open-ended layout, newly published quarters are added to the housing fact automatically.
    """
    project = Project(spark, root, city)
    ingest_all(spark, landing_dir, project.raw_dir, strict, layout)
    project.store.load_datasets(project.raw_dir)
    project.build()
    return project.warehouse, project.warehouse.test()
