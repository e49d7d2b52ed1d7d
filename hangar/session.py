"""A SparkSession with defaults suited to the warehouse jobs.

Each default is applied only when the deployment's configuration (submit-time
settings and ``spark-defaults.conf``) does not set that key, so cluster-wide
choices always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed around, with the reason for each.
DEFAULTS: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (a customer with a tenth of all orders), pick broadcast joins
    # from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start with many shuffle partitions and let adaptive execution merge them,
    # so no single reducer has to spill a huge partition.
    "spark.sql.shuffle.partitions": "2000",
    # Scan splits of a size executors read comfortably.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Exact whole-stream de-duplication keeps large state; RocksDB keeps it on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "hangar", master: str | None = None,
                  overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, filling in ``DEFAULTS`` for keys the deployment leaves unset.

    ``overrides`` always apply (for example fewer shuffle partitions on a laptop).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    deployed = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not deployed.contains(key):
            spark.conf.set(key, value)
    for key, value in (overrides or {}).items():
        spark.conf.set(key, value)
    return spark
