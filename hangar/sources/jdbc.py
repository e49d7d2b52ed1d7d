"""Snapshot reads of operational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


FETCH_ROWS = 10_000


def key_bounds_query(table: str, key: str) -> str:
    """A derived table of one row: the smallest and largest key, found by the database itself."""
    return f"(select min({key}) as low, max({key}) as high from {table}) key_bounds"


def range_options(key: str, low, high, num_partitions: int) -> dict[str, str]:
    """Reader options that cut the keys ``low`` to ``high`` into ranges; none when the table has no key."""
    if low is None:
        return {}
    return {"partitionColumn": key, "lowerBound": str(int(low)), "upperBound": str(int(high) + 1),
            "numPartitions": str(num_partitions)}


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str | None = None,
                    num_partitions: int = 8, properties: dict[str, str] | None = None,
                    schema: StructType | None = None) -> DataFrame:
    """Read all rows and columns of one table, range-partitioned on a numeric key.

    The database computes the key's bounds and sends one row; executors then
    read ``num_partitions`` key ranges in parallel, so no rows pass through
    the driver.  With a declared ``schema`` the columns are cast to it and
    put in its order.  Rows arrive ``FETCH_ROWS`` at a time unless ``properties``
    sets ``fetchsize``.
    """
    props = {"fetchsize": str(FETCH_ROWS), **(properties or {})}

    reader = spark.read.format("jdbc").option("url", url).options(**props)
    ranges = {}
    if key:
        low, high = reader.option("dbtable", key_bounds_query(table, key)).load().first()
        ranges = range_options(key, low, high, num_partitions)
    df = reader.option("dbtable", table).options(**ranges).load()
    if schema is not None:
        lower = {c.lower(): c for c in df.columns}
        df = df.select(*[df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


#: How databases that keep earlier rows read a table as of a moment.
AS_OF = {
    "mariadb": "{table} for system_time as of timestamp '{moment}'",
    "sqlserver": "{table} for system_time as of '{moment}'",
    "oracle": "{table} as of timestamp timestamp '{moment}'",
}


def table_at(table: str, moment: str, as_of: str) -> str:
    """A derived table with the rows that ``table`` held at ``moment``; ``as_of`` names the database kind in ``AS_OF``."""
    return f"(select * from {AS_OF[as_of].format(table=table, moment=moment)}) {table}_then"


def moment_query(as_of: str) -> str:
    """A derived table of one row: the database's own clock, as text."""
    clock = {"sqlserver": "convert(varchar(26), sysutcdatetime(), 121)",
             "oracle": "to_char(systimestamp, 'YYYY-MM-DD HH24:MI:SS.FF6')"}.get(as_of, "cast(now(6) as char(26))")
    return f"(select {clock} as moment{' from dual' if as_of == 'oracle' else ''}) clock"


def read_jdbc_snapshot(spark: SparkSession, url: str, tables: dict[str, StructType],
                       keys: dict[str, str] | None = None, num_partitions: int = 8,
                       properties: dict[str, str] | None = None, as_of: str | None = None) -> dict[str, DataFrame]:
    """Read each named table whole with its declared schema: ``{name: DataFrame}``.

    ``keys`` names the partitioning column per table (default: the first
    column of its schema).  Executors read over many connections, so tables that change meanwhile
    are of one moment only with ``as_of`` (``mariadb``, ``sqlserver``, ``oracle``): the database's
    clock is read once, and every part of every table, read again after a failure too, shows the rows of that
    moment. That needs tables with system versioning (or flashback). Any other database must not
    be written during the read: point ``url`` at a replica that is held.
    """
    keys, moment = keys or {}, None
    if as_of:
        moment = spark.read.format("jdbc").option("url", url).options(**(properties or {})).option(
            "dbtable", moment_query(as_of)).load().first()[0]
    return {
        name: read_jdbc_table(spark, url, table_at(name, moment, as_of) if as_of else name, keys.get(name, schema.fields[0].name),
                              num_partitions, properties, schema)
        for name, schema in tables.items()
    }
