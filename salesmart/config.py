"""Session settings the jobs are designed around.

The star join relies on adaptive execution: runtime conversion of small
joins to broadcasts, coalescing of small shuffle partitions and splitting
of skewed ones (a reseller account or a NULL card id can hold a large share
of the orders).  ``tune_session`` turns these on and sizes partitions for
large inputs, leaving alone anything the caller has already set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
}


def tune_session(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Applies the recommended runtime settings that are not already set
    explicitly and returns what was applied."""
    wanted = {**RECOMMENDED, **(overrides or {})}
    applied = {}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in wanted.items():
        if key in explicit and key not in (overrides or {}):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
