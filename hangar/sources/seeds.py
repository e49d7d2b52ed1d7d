"""Small lookup tables shipped as CSV files (seeds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangar import schemas
from hangar.sources.files import read_object_csv
from hangar.sources.tables import replace_table

SEEDS = {
    "seed_product_catalog": schemas.SEED_PRODUCT_CATALOG,
    "seed_component_categories": schemas.SEED_COMPONENT_CATEGORIES,
}


def read_seeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read ``<folder>/<seed>.csv`` for each seed with its declared schema.

    Quoted fields may contain commas.
    """
    return {name: read_object_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
            for name, schema in SEEDS.items()}


def load_seeds(spark: SparkSession, folder: str, database: str = "seeds") -> DataFrame:
    """Load every seed as a table, replacing it, and report (table_name, rows)."""
    counts = [(name, replace_table(df, name, database=database)) for name, df in read_seeds(spark, folder).items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
