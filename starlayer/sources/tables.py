"""Layer tables addressed by path, and managed tables in the Spark catalog.

Bronze and silver writes may replace a table's schema; gold writes and catalog
publishing refuse a stored schema with other column names or types. Every write
goes to a folder of its own, and the table is then switched to it. So a run that
stops midway leaves the old rows, and whoever has opened a table can read it to
the end, even if another session publishes it anew. Formats with transactions
of their own, such as Delta, are written in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.session import PARQUET_OPTIONS
from starlayer.sources.versions import Versions

#: Formats whose own log makes a write take effect in one step.
TRANSACTIONAL = {"delta"}
#: Names the folders of a table's parts, and a column while they are written.
PART = "__part"


class SchemaMismatch(ValueError):
    """A write would change the column names or types of a stored table."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _check_same_shape(stored: StructType, new: StructType, what: str) -> None:
    if _shape(stored) != _shape(new):
        raise SchemaMismatch(f"{what}: stored columns {_shape(stored)} differ from {_shape(new)}")


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a layer table, with its stored types.

    A folder of plain files, written by others, is read as it is.
    """
    current = Versions(spark, path).current() if fmt not in TRANSACTIONAL else {}
    parts = [f"{folder}/{PART}={part}" for part, folder in sorted(current.items())]
    return spark.read.format(fmt).load(parts or path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def from_footers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let counts of Parquet tables opened and run in this block be answered by the files' footers alone."""
    formats = [f for f in spark.conf.get("spark.sql.sources.useV1SourceList").split(",") if f.strip() != "parquet"]
    return _settings(spark, {"spark.sql.sources.useV1SourceList": ",".join(formats), "spark.sql.parquet.aggregatePushdown": "true"})


def count_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[int, dict[str, int]]:
    """Rows of a stored table, and NULLs by column.

    Parquet files tell both in their footers, so no rows are read, unless a
    column has such long values that a file keeps no statistics of it.
    """

    def counted() -> dict[str, int]:
        df = table_scan(spark, path, fmt)
        return df.agg(F.count(F.lit(1)).alias("rows"), *(F.count(F.col(f"`{c}`")).alias(f"of_{c}") for c in df.columns)).first().asDict()

    try:
        with from_footers(spark):
            found = counted()
    except (PySparkException, Py4JJavaError):  # any other fault meets the plain count too
        found = counted()
    rows, *filled = (n or 0 for n in found.values())  # a table without rows has no footer to ask
    return rows, {name.removeprefix("of_"): rows - n for name, n in zip(list(found)[1:], filled)}


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table stored at path, or None when there is none."""
    try:
        return table_scan(spark, path, fmt).schema
    except AnalysisException:
        return None


def _writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    return df.write.format(fmt).options(**(PARQUET_OPTIONS if fmt == "parquet" else {}))


def write_parts(df: DataFrame, path: str, part: Column, fmt: str = "parquet") -> None:
    """Write rows by part, each as the new version of that part; the table's other parts stay.

    Each part is switched in one step. ``part`` gives short names, such as years.
    """
    versions = Versions(df.sparkSession, path)
    folder = versions.new_folder()
    # Brings a small part's rows together and splits a large one, so files are neither tiny nor huge.
    _writer(df.withColumn(PART, part).hint("rebalance", PART), fmt).partitionBy(PART).save(folder)
    for name in versions.subfolders(folder, f"{PART}="):
        versions.switch(folder, name)


def _write_whole(df: DataFrame, path: str, fmt: str) -> None:
    versions = Versions(df.sparkSession, path)
    folder = versions.new_folder()
    _writer(df, fmt).save(f"{folder}/{PART}=all")
    versions.switch(folder)


def overwrite_replace_schema(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table's rows and schema; they may be made from the table itself."""
    if fmt in TRANSACTIONAL:
        df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").save(path)
    else:
        _write_whole(df, path, fmt)


def overwrite_keep_schema(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table's rows; a stored table with other columns or types is refused."""
    stored = stored_schema(df.sparkSession, path, fmt)
    if stored is not None:
        _check_same_shape(stored, df.schema, path)
    if fmt in TRANSACTIONAL:
        df.write.format(fmt).mode("overwrite").save(path)
    else:
        _write_whole(df, path, fmt)


def catalog_table_schema(spark: SparkSession, name: str) -> StructType | None:
    """Schema of a permanent table of this name in the current database, if any."""
    db = spark.catalog.currentDatabase()
    for t in spark.catalog.listTables(db):
        if t.name == name and not t.isTemporary:
            return spark.table(_qualified(spark, name)).schema
    return None


def _qualified(spark: SparkSession, name: str) -> str:
    catalog = spark.catalog.currentCatalog()
    db = spark.catalog.currentDatabase()
    return f"`{catalog}`.`{db}`.`{name}`"


def save_catalog_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create or replace a managed table in the current database.

    A replacement with other column names or types is refused. Each call writes
    a snapshot below the database's folder and switches the table to it. Earlier
    snapshots stay for their readers; see ``old_snapshots``.

    If files that this catalog doesn't know lie in a new table's own folder,
    they may be another session's, so they stay. Spark then can't manage the
    table, and it is created as an external one.
    """
    spark = df.sparkSession
    if fmt in TRANSACTIONAL:
        df.write.format(fmt).mode("overwrite").saveAsTable(_qualified(spark, name))
        return
    stored = catalog_table_schema(spark, name)
    if stored is not None:
        _check_same_shape(stored, df.schema, name)
    versions = Versions(spark, _snapshots(spark, name))
    folder = versions.new_folder()
    _writer(df, fmt).save(folder)
    if stored is None:
        try:
            spark.catalog.createTable(_qualified(spark, name), source=fmt, schema=df.schema)
        except PySparkException as e:
            if e.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            spark.catalog.createTable(_qualified(spark, name), path=folder, source=fmt, schema=df.schema)
    spark.sql(f"ALTER TABLE {_qualified(spark, name)} SET LOCATION '{folder}'")
    versions.switch(folder)


def _snapshots(spark: SparkSession, name: str) -> str:
    database = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri
    return f"{database.rstrip('/')}/_snapshots/{name.lower()}"


def old_snapshots(spark: SparkSession, name: str) -> list[str]:
    """Folders with earlier rows of a published table, to be deleted when nobody reads them any more."""
    return Versions(spark, _snapshots(spark, name)).superseded()


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A permanent table of the current database, never a temporary view."""
    return spark.table(_qualified(spark, name))


@dataclass(frozen=True)
class TableStore:
    """Layer tables kept as folders below one root: ``<root>/<layer>/<name>``."""

    root: str
    fmt: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return table_scan(spark, self.path(layer, name), self.fmt)

    def count(self, spark: SparkSession, layer: str, name: str) -> tuple[int, dict[str, int]]:
        """Rows of a table, and NULLs by column."""
        return count_stored(spark, self.path(layer, name), self.fmt)

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write rows and schema, then return the table as stored."""
        overwrite_replace_schema(df, self.path(layer, name), self.fmt)
        return self.read(df.sparkSession, layer, name)

    def replace_keep_schema(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write rows under the stored schema, then return the table as stored."""
        overwrite_keep_schema(df, self.path(layer, name), self.fmt)
        return self.read(df.sparkSession, layer, name)
