"""Several tables that become visible together.

A release is a database of its own. Its tables are written one by one, and readers find them
only when the whole release is published, which is one change of the catalog. A table is in
the catalog only once it is complete, so a load that was stopped goes on with the tables that
the release still lacks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hangar.sources.tables import new_table, point_view


def add_tables(spark: SparkSession, release: str, tables: dict[str, DataFrame | Callable[[], DataFrame]],
               parallelism: int = 4) -> dict[str, DataFrame]:
    """Store each table in ``release`` unless it is there, and return all of them as stored."""
    def add(name: str) -> DataFrame:
        full = f"`{release}`.`{name}`"
        if not spark.catalog.tableExists(full):
            table = tables[name]
            new_table(table() if callable(table) else table, release, name)
        return spark.table(full)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{release}`")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(tables, pool.map(add, tables)))


def publish_release(spark: SparkSession, name: str, release: str) -> None:
    """From now on readers of ``name`` find the tables of ``release``."""
    point_view(spark, name, "current_release", f"SELECT '{release}' AS release")


def released_tables(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The tables of the release that is current now; they stay readable when another one is published."""
    release = spark.table(f"`{name}`.current_release").first()["release"]
    return {t.name: spark.table(f"`{release}`.`{t.name}`") for t in spark.catalog.listTables(release) if not t.isTemporary}
