"""Reading raw tables by logical name with their declared schemas.

A raw table ``name`` lives at ``<source_dir>/<name>.parquet`` (a file or a
folder of part files).  The reader checks the stored schema against the
declared one before any data is read and fails on a missing column or an
incompatible type; it accepts exact matches and lossless widenings
(smaller integers to bigint, float to double, a decimal that fits).
Nothing is filtered, deduplicated or trimmed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from salesmart.sources.schemas import ALL_SCHEMAS, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not fit its declared schema."""


_INTEGERS = (ByteType, ShortType, IntegerType, LongType)


def _fits(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, LongType):
        return isinstance(actual, _INTEGERS)
    if isinstance(declared, DoubleType):
        return isinstance(actual, (FloatType, *_INTEGERS[:3]))
    if isinstance(declared, DecimalType):
        if isinstance(actual, DecimalType):
            return (actual.scale <= declared.scale
                    and actual.precision - actual.scale <= declared.precision - declared.scale)
        if isinstance(actual, _INTEGERS):
            digits = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}[type(actual)]
            return digits <= declared.precision - declared.scale
    return False


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Selects the declared columns with their declared types from ``df``,
    raising :class:`SchemaMismatch` on a missing column or a lossy type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _fits(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def file_stamp(path: str):
    """Modification time and size of a local file or folder, so that a
    replaced table is noticed; None for remote paths."""
    if "://" in path and not path.startswith("file:"):
        return None
    local = path[len("file:"):] if path.startswith("file:") else path
    try:
        st = os.stat(local)
    except OSError:
        return None
    if os.path.isdir(local):
        parts = [os.stat(os.path.join(local, f)) for f in sorted(os.listdir(local))]
        return (st.st_mtime_ns, tuple((p.st_mtime_ns, p.st_size) for p in parts))
    return (st.st_mtime_ns, st.st_size)


# Stored schemas already checked in this process, by (path, stamp); reading
# a footer costs a round trip to storage, so each table is checked once.
_CHECKED: dict[tuple, StructType] = {}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scans one raw table by logical name with its declared schema."""
    if name not in ALL_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    path = table_path(source_dir, name)
    key = (path, file_stamp(path))
    stored = _CHECKED.get(key) if key[1] is not None else None
    if stored is None:
        df = spark.read.parquet(path)
        out = conform(df, ALL_SCHEMAS[name], name)
        if key[1] is not None:
            _CHECKED[key] = df.schema
        return out
    return conform(spark.read.schema(stored).parquet(path), ALL_SCHEMAS[name], name)


class Sources(Mapping):
    """The raw tables of one source folder, read lazily by logical name.

    ``overrides`` replaces individual tables by DataFrames, which lets a
    caller feed the same operators from another origin (a catalog table, a
    stream batch, a test fixture)."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}
        for name, df in (overrides or {}).items():
            self._frames[name] = conform(df, ALL_SCHEMAS[name], name) if name in ALL_SCHEMAS else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir is None:
                raise KeyError(name)
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def __iter__(self):
        names = set(self._frames)
        if self.source_dir is not None:
            names |= {n for n in RAW_SCHEMAS if os.path.exists(table_path(self.source_dir, n))}
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))


def raw_row_counts(sources: Mapping[str, DataFrame], names: Iterable[str] = tuple(RAW_SCHEMAS)) -> DataFrame:
    """One row per raw table: ``table_name`` and the number of rows read,
    repeats included.  All scans run in one job."""
    parts = [sources[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
