"""Reading the warehouse tables by their declared schemas.

`read_table` checks a table's stored schema against the declared one before
any job runs: a missing column or a column of another type raises
`SchemaMismatch`. Integer columns stored narrower than declared and timestamps
stored with or without a zone are accepted and cast, since both read losslessly.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an incompatible type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, _INTEGRAL) and isinstance(stored, _INTEGRAL):
        order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
        rank = {cls: i for i, cls in enumerate(order)}
        return rank[type(stored)] <= rank[type(declared)]
    if isinstance(declared, _TIMESTAMPS) and isinstance(stored, _TIMESTAMPS):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch listing every declared column missing or mistyped in `stored`."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif not _compatible(by_name[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check a DataFrame against the declared schema of table `name` and cast to it."""
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under `base`, checked against its declared schema.

    Spark infers the stored schema from one file's footer. Columns stored with a
    compatible but different type are cast.
    """
    return conform(spark.read.parquet(table_path(base, name)), name)


class Tables(Mapping[str, DataFrame]):
    """The twelve input tables, read lazily by name and cached per instance.

    Only the tables a query touches are opened, and Spark prunes their columns
    to the ones the query uses.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def validate(self, names: Iterable[str] = TABLE_NAMES) -> "Tables":
        """Open and check the named tables now, so a bad input fails before any job runs.

        Each stored-schema check is a small Spark job reading one Parquet footer;
        the checks of different tables run concurrently. Every mismatch found is
        reported together.
        """
        todo = [n for n in names if n not in self._frames]
        for n in todo:
            if n not in SCHEMAS:
                raise KeyError(n)
        if self.base is None and todo:
            raise KeyError(f"table {todo[0]} was not given")
        problems = []
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(todo)))) as pool:
            futures = {n: pool.submit(read_table, self.spark, self.base, n) for n in todo}
            for n, fut in futures.items():
                try:
                    self._frames[n] = fut.result()
                except SchemaMismatch as e:
                    problems.append(str(e))
        if problems:
            raise SchemaMismatch("; ".join(problems))
        return self


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
