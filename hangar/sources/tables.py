"""Reading source tables and landing results as catalog tables.

Tables live in a folder as ``<folder>/<name>.parquet`` (a file or a folder of
part files).  They are always read with the declared schema from
``hangar.schemas``; Parquet column pruning and filter pushdown still apply
because the DataFrames stay lazy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hangar import schemas

ALL_SCHEMAS: dict[str, StructType] = {**schemas.SOURCE_TABLES, **schemas.PLANNING_TABLES}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    schema = schema or ALL_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse location, where landed tables are stored."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local test session), a folder inside the
    warehouse is used and registered, so nothing lands on a machine-local
    temporary path that executors of a cluster could not see.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{warehouse_dir(spark)}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


_staged: list[str] = []


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then all see the same rows, and survive lost executors without repeating
    what came before. ``discard_staged`` removes the folder.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    _staged.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard_staged(spark: SparkSession) -> None:
    """Remove what this process staged; results that are still to be read from it are lost."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while _staged:
        path = jvm.org.apache.hadoop.fs.Path(_staged.pop())
        path.getFileSystem(conf).delete(path, True)


def new_table(df: DataFrame, database: str, name: str, partition_by: list[str] | None = None,
              bucket_by: tuple[int, list[str]] | None = None, folder: str | None = None) -> None:
    """Store ``df`` as a catalog table in a folder that nothing has used before.

    The catalog knows the table only once all its rows are written. ``bucket_by`` (bucket count,
    columns) stores the rows hash-bucketed and sorted on those columns, so joins between
    tables bucketed alike need no shuffle.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = folder or f"{warehouse_dir(spark)}/{database}.db/{name}"
    writer = df.write.format("parquet").option("path", f"{folder}/{uuid.uuid4().hex}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        count, cols = bucket_by
        writer = writer.bucketBy(count, *cols).sortBy(*cols)
    writer.saveAsTable(f"`{database}`.`{name}`")


def point_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Make ``database.name`` show ``query``, by one change of the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
        spark.sql(f"DROP TABLE {full}")  # stored under this name itself, before versions were kept
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {query}")


def replace_table(df: DataFrame, name: str, database: str = "raw", location: str | None = None,
                  partition_by: list[str] | None = None,
                  bucket_by: tuple[int, list[str]] | None = None, count: bool = True) -> int | None:
    """Replace a catalog table whole (rows and columns) and return the rows it now holds.

    Each call writes a version of its own to ``<database>_versions`` and then points the view
    ``database.name`` to it. Readers see the old version whole until then, and keep it if they
    started earlier; a write that fails leaves it in place. Earlier versions are never removed
    here: ``earlier_versions`` names them. Unless ``count`` is off, rows are counted on the stored
    table, which for Parquet reads only file footers. ``location`` is the folder for the versions.
    """
    spark = df.sparkSession
    versions, version = f"{database}_versions", f"{name}__{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    new_table(df, versions, version, partition_by, bucket_by, location)
    point_view(spark, database, name, f"SELECT * FROM `{versions}`.`{version}`")
    return spark.table(f"`{database}`.`{name}`").count() if count else None


def earlier_versions(spark: SparkSession, name: str, database: str = "raw") -> list[str]:
    """Stored versions of a table but the latest, oldest first, for whoever decides when they can go."""
    return sorted(t.name for t in spark.catalog.listTables(f"{database}_versions") if t.name.rpartition("__")[0] == name)[:-1]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame by name without storing it (a lazy view)."""
    df.createOrReplaceTempView(name)
    return df


def publish_mart(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store a mart in the ``marts`` database, replaced whole; return the stored table."""
    replace_table(df, name, database="marts", location=location, count=False)
    return df.sparkSession.table(f"marts.`{name}`")
