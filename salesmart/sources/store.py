"""A folder of stored tables that readers always see whole.

Each write goes to a fresh version folder; only after the data is fully
committed does a one-row manifest entry make that version current.  A
write that stops half way leaves no manifest entry, so readers keep seeing
the previous version and a rerun simply writes another version: there is
never a partial or doubled table.  Everything goes through Spark's own
readers and writers, so the root may be any path the cluster can reach
(HDFS, an object store, a shared mount).

Old versions are kept; removing them is left to the storage's retention
policy, since this module deletes nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("version", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("note", StringType(), True),
])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``
    or the SparkContext's checkpoint directory."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/_manifest/{name}"

    def _data_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v{version}"

    def current(self, name: str) -> dict | None:
        """The manifest entry of the current version, or None."""
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path(name))
        except AnalysisException:
            return None
        row = m.agg(F.max_by(F.struct(*MANIFEST_SCHEMA.fieldNames()), "version").alias("e")).first()
        return None if row is None or row["e"] is None else row["e"].asDict()

    def current_all(self) -> dict[str, dict]:
        """The current manifest entry of every stored table, in one job."""
        try:
            m = (self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
                 .parquet(f"{self.root}/_manifest"))
        except AnalysisException:
            return {}
        rows = (m.groupBy("table_name")
                .agg(F.max_by(F.struct(*MANIFEST_SCHEMA.fieldNames()), "version").alias("e")).collect())
        return {r["table_name"]: r["e"].asDict() for r in rows}

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read_many(self, names, schemas: Mapping[str, StructType] = {}) -> dict[str, DataFrame]:
        """The current version of several tables, looked up in one job.  A
        table stored by partitions needs its schema here if it can be empty."""
        entries = self.current_all()
        missing = [n for n in names if n not in entries]
        if missing:
            raise KeyError(f"no committed version of {', '.join(missing)} under {self.root}")
        return {n: self._scan(n, entries[n]["version"], schemas.get(n)) for n in names}

    def _scan(self, name: str, version: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._data_path(name, version))

    def read(self, name: str) -> DataFrame:
        entry = self.current(name)
        if entry is None:
            raise KeyError(f"no committed version of {name} under {self.root}")
        return self._scan(name, entry["version"])

    def write(self, name: str, df: DataFrame, note: str | None = None, partition_by: tuple[str, ...] = ()) -> int:
        """Replaces ``name`` whole with ``df`` and returns its row count as
        read back from the stored files."""
        version = new_version()
        path = self._data_path(name, version)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        rows = self._scan(name, version, df.schema).count()
        self.commit(name, version, note, rows)
        return rows

    def commit(self, name: str, version: str, note: str | None = None, row_count: int | None = None) -> None:
        """Makes ``version`` current for ``name``: one manifest row, written
        only after that version's data is complete."""
        entry = self.spark.createDataFrame([(name, version, row_count, note)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._manifest_path(name))


def default_store_root(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> str:
    """A store folder under the shared checkpoint folder, one per source
    folder and library version, so that rebuilding from the same input
    replaces the same tables."""
    from salesmart import __version__

    where = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    token = uuid.uuid5(uuid.NAMESPACE_URL, f"{where}#{__version__}")
    return f"{shared_dir(spark).rstrip('/')}/salesmart/{purpose}-{token.hex[:16]}"
