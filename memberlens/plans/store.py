"""A stored report table with all-or-nothing commits, restatement merges and month backfills.

Late loads restate months that were already reported, so the stored report
must be refreshed without ever exposing a half-written state. Plain Parquet
has no transactions, so the table is kept as numbered versions:

    <root>/data/version=<n>/   a complete copy of the table, partitioned by month_end
    <root>/commits/            one small JSON record per committed version

A version becomes visible only once its commit record is written, after its
data files were fully committed by Spark's output committer. A run stopped
before that leaves an invisible version that the next run overwrites, so
restarts never duplicate rows. Readers always see the newest committed version.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEY = ["month_end", "location_key"]


class ReportStore:
    """Versioned storage of a keyed table under `root`, partitioned by `partition_by` when given."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = "month_end"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    @property
    def _data(self) -> str:
        return f"{self.root}/data"

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                "version long, committed_at string, run_id string, months array<date>, "
                "inserted long, updated long, deleted long"
            ).json(self._commits)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        c = self.commits()
        if c is None:
            return None
        row = c.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, schema=None) -> DataFrame | None:
        """The newest committed version, or None before any commit."""
        v = self.current_version()
        return None if v is None else self.read_version(v, schema)

    def stage(self, table: DataFrame) -> int:
        """Write `table` as the next version without making it visible; returns its number."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        path = f"{self._data}/version={version}"
        if self.partition_by:
            table.repartition(self.partition_by).write.mode("overwrite").partitionBy(self.partition_by).parquet(path)
        else:
            table.write.mode("overwrite").parquet(path)
        return version

    def read_version(self, version: int, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self._data}/version={version}")

    def complete(self, path: str) -> bool:
        """True when a dataset at `path` was fully written (its job wrote the success marker)."""
        try:
            self.spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
            return True
        except AnalysisException:
            return False

    def publish(self, version: int, run_id: str = "", months=None,
                inserted: int = 0, updated: int = 0, deleted: int = 0) -> None:
        """Make a staged version the current one by appending its commit record."""
        record = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc).isoformat(), run_id, list(months or []),
              inserted, updated, deleted)],
            "version long, committed_at string, run_id string, months array<date>, "
            "inserted long, updated long, deleted long")
        record.coalesce(1).write.mode("append").json(self._commits)

    def finished_runs(self, name: str) -> int:
        """How many runs of this name were finished."""
        try:
            return self.spark.read.schema("name string").json(f"{self.root}/finished").where(F.col("name") == name).count()
        except AnalysisException:
            return 0

    def finish_run(self, name: str) -> None:
        self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").json(f"{self.root}/finished")

    def commit(self, table: DataFrame, run_id: str = "", months=None) -> int:
        version = self.stage(table)
        self.publish(version, run_id, months)
        return version


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def _changes(new: DataFrame, old: DataFrame, measures: list[str]) -> DataFrame:
    """Keys inserted, updated or deleted between `old` and `new`, one row per changed key."""
    n = new.select(*KEY, F.struct(*measures).alias("n"))
    o = old.select(*KEY, F.struct(*measures).alias("o"))
    j = n.join(o, KEY, "full_outer")
    kind = (
        F.when(F.col("o").isNull(), "inserted")
        .when(F.col("n").isNull(), "deleted")
        .when(~F.col("n").eqNullSafe(F.col("o")), "updated")
    )
    return j.select(*KEY, kind.alias("change")).where(F.col("change").isNotNull())


def restatement_upsert(store: ReportStore, report: DataFrame) -> DataFrame:
    """Make the stored table equal `report`; returns the stored table after the run.

    The report is computed once and staged as the next version; comparing it
    with the current version gives the keys inserted, updated (any measure
    differs, NULLs compared as equal) and deleted. Only when something changed
    is the staged version published, so rerunning with the same inputs changes
    nothing, and a run stopped before publishing leaves the previous version
    in place for the rerun to finish.
    """
    columns = report.columns
    measures = [c for c in columns if c not in KEY]
    old_version = store.current_version()
    staged = store.stage(_ordered(report, columns))
    new = _ordered(store.read_version(staged, report.schema), columns)
    if old_version is None:
        store.publish(staged, run_id="restatement", inserted=new.count())
    else:
        old = _ordered(store.read_version(old_version, report.schema), columns)
        counts = {r["change"]: r["n"] for r in _changes(new, old, measures).groupBy("change").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        if counts:
            store.publish(staged, run_id="restatement", inserted=counts.get("inserted", 0),
                          updated=counts.get("updated", 0), deleted=counts.get("deleted", 0))
    return _ordered(store.read(report.schema), columns)


def _run_id(from_month: date, to_month: date, as_of) -> str:
    text = f"backfill:{from_month}:{to_month}:{as_of}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def month_backfill(store: ReportStore, report: DataFrame, from_month: date, to_month: date,
                   as_of=None, months_per_commit: int = 12) -> DataFrame:
    """Replace the stored rows of months in [from_month, to_month] with the report's rows for them.

    Stored rows of other months are untouched. The report's rows for the range
    are computed once and staged; the months are then committed in chunks. A
    backfill that was stopped is resumed by the next one with the same range and
    report date: it reuses the staged rows, skips the committed chunks and
    finishes the rest. After a finished one, the next starts afresh, so it takes
    in restated input.
    Returns the stored rows of the range after the run.
    """
    schema = report.schema
    columns = report.columns
    in_range = (F.col("month_end") >= F.lit(from_month)) & (F.col("month_end") <= F.lit(to_month))
    base_id = _run_id(from_month, to_month, as_of)
    run_id = f"{base_id}-{store.finished_runs(base_id)}"
    staging = f"{store.root}/staging/run={run_id}"
    if not store.complete(staging):
        report.where(in_range).write.mode("overwrite").parquet(staging)
    fresh_all = _ordered(store.spark.read.schema(schema).parquet(staging), columns)

    months = {r["month_end"] for r in fresh_all.select("month_end").distinct().collect()}
    current = store.read(schema)
    if current is not None:
        months |= {r["month_end"] for r in current.where(in_range).select("month_end").distinct().collect()}
    done: set = set()
    commits = store.commits()
    if commits is not None:
        done = {r["m"] for r in commits.where(F.col("run_id") == run_id)
                .select(F.explode("months").alias("m")).collect()}
    todo = sorted(m for m in months if m not in done)
    for i in range(0, len(todo), months_per_commit):
        chunk = todo[i:i + months_per_commit]
        in_chunk = F.col("month_end").isin(chunk)
        fresh = fresh_all.where(in_chunk)
        current = store.read(schema)
        merged = fresh if current is None else _ordered(current, columns).where(~in_chunk).unionByName(fresh)
        store.commit(merged, run_id=run_id, months=chunk)
    store.finish_run(base_id)
    result = store.read(schema)
    if result is None:
        return fresh_all.where(F.lit(False))
    return _ordered(result, columns).where(in_range)


def new_store_root(spark: SparkSession, name: str) -> str:
    """A new folder for a stored table under the cluster's shared checkpoint folder.

    Only a local session may lack that setting; it gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a folder for the stored table")
        return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
