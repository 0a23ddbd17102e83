"""A warehouse of date-partitioned Parquet tables with idempotent merges.

Parquet has no MERGE or DELETE, so the merge semantics live here:

* ``append``: plain append (the raw price log).
* ``insert_new``: stored rows win; only keys not yet stored are appended.
  Keys compare null-safely, so a protocol total (null asset) is not inserted
  twice.
* ``upsert_latest``: the row with the greatest order wins per key; only the
  dates the batch touches are rewritten (dynamic partition overwrite).
* ``replace_days``: the landed rows of some days become those of a new load;
  only days that differ are rewritten.
* ``prune``: retention; affected dates are rewritten and dates left without
  rows are emptied, so they are gone on re-read.

Rows that an older store holds are taken in once with ``take_history`` and are
then rows like any other: merges see them, retention deletes them, and a
reopened warehouse returns them.  They carry ``was_stored``, and no load
replaces them.
"""

from __future__ import annotations

import os
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tvlforge.functions.calendar import time_id, utc_date
from tvlforge.functions.keys import surrogate_key
from tvlforge.schemas import FACT_KEYS, PARTITION_COLUMN, WAREHOUSE
from tvlforge.session import shared_dir


def null_safe_match(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class Warehouse:
    """Tables below ``root``: ``<root>/<table>/<partition>=<value>/part-*.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # ------------------------------------------------------------------ reads
    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        """Whether the folder of a table (or of anything else below the root) is there."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def read(self, table: str) -> DataFrame:
        """All rows of a table."""
        schema = WAREHOUSE[table]
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schema.fieldNames())

    # ----------------------------------------------------------------- writes
    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        """Select the table's columns in order; dimension keys missing from ``df`` are derived from the names."""
        schema = WAREHOUSE[table]
        derived = {
            "protocol_id": lambda: surrogate_key(F.col("protocol_name")),
            "asset_id": lambda: F.when(F.col("asset_symbol").isNotNull(), surrogate_key(F.col("asset_symbol"))),
            "time_id": lambda: time_id(F.col("snapshot_date")),
        }
        cols = []
        for f in schema.fields:
            if f.name in df.columns:
                c = F.col(f.name)
            elif f.name in derived and table != "dim_time":
                c = derived[f.name]()
            else:
                c = F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def _writer(self, df: DataFrame, table: str, mode: str) -> DataFrameWriter:
        """A writer that gives each date few files: rows are dealt by date, and Spark splits a large date again."""
        part = PARTITION_COLUMN.get(table)
        return df.hint("rebalance", part).write.mode(mode).partitionBy(part) if part else df.write.mode(mode)

    def init(self, reset: bool = False) -> list[str]:
        """Create every table empty; with ``reset`` existing rows are dropped."""
        made = []
        for table, schema in WAREHOUSE.items():
            if self.exists(table) and not reset:
                continue
            empty = self.spark.createDataFrame([], schema)
            self._writer(empty, table, "overwrite").parquet(self.path(table))
            made.append(table)
        return made

    def append(self, table: str, df: DataFrame) -> None:
        self._writer(self._conform(table, df), table, "append").parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a whole table (used for dimensions and registries)."""
        staged = self._conform(table, df).checkpoint()
        self._writer(staged, table, "overwrite").parquet(self.path(table))

    def quarantine(self, rejects: DataFrame) -> int:
        """Add rejected responses (as ``response_rejects`` lists them) to the quarantine table, each once."""
        return self.insert_new("quarantine", rejects.withColumn("snapshot_date", utc_date(F.col("fetched_at"))))

    def save_report(self, name: str, df: DataFrame) -> str:
        """Write a side output (quarantine, run report) to ``<root>/reports/<name>``; return its path."""
        path = os.path.join(self.root, "reports", name)
        df.write.mode("overwrite").parquet(path)
        return path

    def add_to_report(self, name: str, df: DataFrame) -> None:
        """Add rows to a report that grows from load to load."""
        df.write.mode("append").parquet(os.path.join(self.root, "reports", name))

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, "reports", name))

    def new_rows(self, table: str, batch: DataFrame, keys: tuple[str, ...] | None = None) -> DataFrame:
        """Batch rows whose key is not stored yet (one per key, the batch must be unique on it).

        Stored rows are first narrowed to the dates the batch touches, so
        only those partitions are read (dynamic partition pruning).
        """
        keys = keys or FACT_KEYS[table]
        part = PARTITION_COLUMN.get(table)
        stored = self.read(table)
        if part and part in batch.columns:
            stored = stored.join(batch.select(part).distinct(), part, "left_semi")
        stored = stored.select(*keys)
        return batch.join(stored, null_safe_match(batch, stored, keys), "left_anti")

    def insert_new(self, table: str, batch: DataFrame, keys: tuple[str, ...] | None = None) -> int:
        """Append the batch rows whose key is not stored yet; return how many were appended."""
        fresh = self._conform(table, self.new_rows(table, batch, keys)).checkpoint()
        n = fresh.count()
        if n:
            self._writer(fresh, table, "append").parquet(self.path(table))
        return n

    def upsert_latest(self, table: str, batch: DataFrame, order: list[str], keys: tuple[str, ...] | None = None) -> int:
        """Per key keep the row with the greatest ``order`` (the batch on ties); rewrite touched dates only."""
        keys = keys or FACT_KEYS[table]
        part = PARTITION_COLUMN[table]
        b = self._conform(table, batch).withColumn("_batch", F.lit(1))
        touched = b.select(part).distinct()
        stored = self.read(table).join(touched, part, "left_semi").withColumn("_batch", F.lit(0))
        both = stored.unionByName(b)
        rank = F.struct(*[F.col(c) for c in order], F.col("_batch"))
        cols = [c for c in WAREHOUSE[table].fieldNames() if c not in keys]
        winners = both.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("w")).select(*keys, "w.*")
        staged = self._conform(table, winners).checkpoint()
        n = staged.count()
        self._writer(staged, table, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(table))
        return n

    def take_history(self, table: str, rows: DataFrame) -> bool:
        """Take in the rows of an older store, once per warehouse; tell whether that happened now.

        Rows keep their values and their repeats.  Landed rows with the key of a stored one give
        way.  A stop on the way leaves no trace that matters: the next call writes the same days again.
        """
        mark = os.path.join("history", table)
        if self.exists(mark):
            return False
        stored = self._conform(table, rows.withColumn("was_stored", F.lit(True)))
        if self.exists(table):
            stored = self._with_landed(table, stored)
        self._overwrite_days(table, stored)
        self.spark.range(1).write.mode("overwrite").parquet(self.path(mark))
        return True

    def _with_landed(self, table: str, stored: DataFrame) -> DataFrame:
        """Stored rows and the landed rows of their dates whose keys they don't have."""
        part, keys = PARTITION_COLUMN[table], FACT_KEYS[table]
        landed = self.read(table).where("not coalesce(was_stored, false)").join(stored.select(part).distinct(), part, "left_semi")
        taken = stored.select(*keys).distinct()
        landed = landed.join(taken, null_safe_match(landed, taken, keys), "left_anti").select(*stored.columns)
        return stored.unionByName(landed).checkpoint()

    def _overwrite_days(self, table: str, rows: DataFrame) -> None:
        """Replace the dates that ``rows`` has, and no others."""
        self._writer(rows, table, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    def _empty_days(self, table: str, days: list[date]) -> None:
        """Leave dates without rows.  They are bounded by the calendar, not by the data."""
        part = PARTITION_COLUMN[table]
        body = StructType([f for f in WAREHOUSE[table].fields if f.name != part])
        for day in days:
            self.spark.createDataFrame([], body).write.mode("overwrite").parquet(os.path.join(self.path(table), f"{part}={day.isoformat()}"))

    def replace_days(self, table: str, rows: DataFrame, days: list[date]) -> DataFrame:
        """Make ``rows`` the landed rows of ``days`` and report the difference; days without one aren't written.

        Rows taken from an older store stay, and win over a landed row with their key.  The report
        has one row per changed day: ``snapshot_date, rows_added, rows_removed, rows_changed, rows_total``.
        """
        part, keys, names = PARTITION_COLUMN[table], FACT_KEYS[table], WAREHOUSE[table].fieldNames()
        now = self.read(table).where(F.col(part).isin(days))
        fresh = self._conform(table, rows).where(F.col(part).isin(days))
        is_old = F.lit(False)
        if "was_stored" in names:
            is_old = F.coalesce("was_stored", F.lit(False))
            old = now.where(is_old).select(*keys).distinct()
            fresh = fresh.join(old, null_safe_match(fresh, old, keys), "left_anti")
        fresh = fresh.checkpoint()
        report = day_changes(now.where(~is_old), fresh, part, keys).checkpoint()
        totals = {r[part]: r.rows_total for r in report.select(part, "rows_total").collect()}
        if not totals:
            return report
        changed = F.col(part).isin(list(totals))
        kept = now.where(is_old & changed).unionByName(fresh.where(changed)).checkpoint()
        self._overwrite_days(table, kept)
        if gone := [d for d, n in totals.items() if not n]:
            filled = {r[part] for r in kept.select(part).where(F.col(part).isin(gone)).distinct().collect()}
            self._empty_days(table, [d for d in gone if d not in filled])
        return report

    def prune(self, table: str, as_of: date | str, days: int = 0, protocol_name: str | None = None) -> int:
        """Delete rows dated before ``as_of - days`` (the cutoff day stays); ``days <= 0`` deletes nothing.

        Returns the number of deleted rows.  Only dates that keep some rows are rewritten.
        """
        if days <= 0 or not self.exists(table):
            return 0
        part = PARTITION_COLUMN[table]
        old = self.read(table).where(F.col(part) < F.date_sub(F.lit(as_of).cast("date"), days))
        doomed = F.lit(True) if protocol_name is None else F.coalesce(F.col("protocol_name") == F.lit(protocol_name), F.lit(False))
        counts = old.groupBy(part).agg(F.count_if(doomed).alias("gone"), F.count(F.lit(1)).alias("rows")).where("gone > 0").collect()
        if mixed := [r[part] for r in counts if r.gone < r["rows"]]:
            self._overwrite_days(table, old.where(F.col(part).isin(mixed) & ~doomed).checkpoint())
        self._empty_days(table, [r[part] for r in counts if r.gone == r["rows"]])
        return sum(r.gone for r in counts)


def day_changes(before: DataFrame, after: DataFrame, part: str, keys: tuple[str, ...]) -> DataFrame:
    """Per date on which two versions of a fact differ: rows added, removed and changed, and rows afterwards.

    Keys are unique in each version, and nulls in them are equal.
    """
    derived = {"protocol_id", "asset_id", "time_id", "was_stored", part, *keys}
    value = F.struct(*[c for c in after.columns if c not in derived])
    tagged = before.select(*keys, F.lit(0).alias("version"), value.alias("value")).unionByName(
        after.select(*keys, F.lit(1).alias("version"), value.alias("value"))
    )
    one = lambda v: F.max(F.when(F.col("version") == v, F.col("value")))
    rows = tagged.groupBy(*keys).agg(one(0).alias("old"), one(1).alias("new"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    days = rows.groupBy(part).agg(
        F.count_if(new & ~old).alias("rows_added"), F.count_if(old & ~new).alias("rows_removed"),
        F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"), F.count_if(new).alias("rows_total"),
    )
    return days.where("rows_added + rows_removed + rows_changed > 0")


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse for one run, below the session's shared folder."""
    return Warehouse(spark, os.path.join(shared_dir(spark), "warehouse", f"{label}-{uuid.uuid4().hex[:12]}"))
