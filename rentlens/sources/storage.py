"""Read and write Parquet tables and small files on the cluster's shared storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setting_lock = threading.Lock()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    with _setting_lock:
        root = (
            spark.conf.get(_CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-"))
            root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary work folder and delete it on exit."""
    folder = work_folder(spark, "scratch")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size statistics,
    so a join broadcasts it only below `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
    """
    return replace_table(rows, work_folder(rows.sparkSession, purpose))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists on the path's file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a schema or settings file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(text.encode())


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
