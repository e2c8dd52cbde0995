"""Session helpers: the shared work folder and a session builder for local use."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: How Parquet tables are written. Names repeat in most columns, but a large table has more of them than the
#: 1 MB dictionary that files have by default, and would then store each in full.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}
#: Folders written inside the innermost open ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by the session's checkpoint setting.

    Lineage is cut and intermediate tables are written only below this folder,
    never in a machine-local temporary folder. When the session names no
    checkpoint folder, a folder below the (shared) warehouse folder is used.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            # The warehouse folder is shared by the cluster; keep work below it.
            folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starlayer_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "starlayer", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session there instead; only the SQL settings below
    matter to the library.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def note_folder(folder: str) -> None:
    """Leave a folder that this run writes to the open block, if there is one."""
    if (folders := _temporary.get()) is not None:
        folders.append(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the intermediate tables that were written in it.

    For jobs that save their result before the block ends: DataFrames made in
    it may read those tables and can't be used afterwards.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for folder in folders:
            _delete(spark, folder)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write rows once as a Parquet table in the shared folder and read them back.

    This fixes nondeterministic values (sampled range boundaries, row ids) and
    cuts the lineage, like a reliable checkpoint, but stores columns in
    Parquet instead of serialized rows, which is several times faster to
    write and read.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{label}-{uuid.uuid4().hex[:12]}"
    note_folder(path)
    df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def write_dealt(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write rows to a new folder dealt into buckets by ``key``, and read them back.

    Joins and groupings by the key then take the rows from where they are,
    without a shuffle. Buckets are known to the catalog only, so the folder is
    a table of it while it is opened.
    """
    spark = df.sparkSession
    name = f"dealt_{uuid.uuid4().hex}"
    df.write.format("parquet").options(**PARQUET_OPTIONS, path=path).bucketBy(buckets, key).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the files stay, as the table has a folder of its own


class Rounds:
    """The written rounds of one iteration, of which only the last two stay in the shared folder.

    A round may read the two before it and must be written by the time the
    next but one is.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_root(spark, label)
        note_folder(self.root)
        self.count = 0

    def write(self, df: DataFrame, key: str | None = None, buckets: int = 0) -> DataFrame:
        """Write one round, dealt into buckets if a key is given, and return it as read back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        if key:
            now = write_dealt(df, path, key, buckets)
        else:
            df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
            now = self.spark.read.parquet(path)
        if self.count > 2:
            _delete(self.spark, f"{self.root}/{self.count - 2}")
        return now


def ship_by_value(module_name: str) -> None:
    """Send the Python functions of a module to executors by value.

    Functions that run in Python workers (state functions, pandas UDFs) are
    then usable even where this package is not installed on the executors.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
