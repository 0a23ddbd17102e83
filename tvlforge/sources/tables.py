"""Typed reads of the input tables of one data folder."""

from __future__ import annotations

import os
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.schemas import FEED_TABLES, INPUTS

#: Tables that grow by landing, and the column with the time of their run or reading.
RUN_TIME = {**{t: "fetched_at" for t in FEED_TABLES}, "lending_rates": "observed_at", "pool_values": "observed_at"}
#: When a record landed; readings without such a time count as landed when they were made.
LANDED_TIME = {**{t: "landed_at" for t in FEED_TABLES}, "lending_rates": "observed_at", "pool_values": "observed_at"}


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


class Inputs:
    """Lazy accessor for the input tables of one folder: ``Inputs(spark, d).tvl_snapshots``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise AttributeError(name)
        return read_input(self.spark, self.base_dir, name)


def on_days(column: Column, days: list[date]) -> Column:
    """Whether a time lies on one of the UTC days, as time ranges that reach the Parquet scan."""
    start = lambda d: datetime.combine(d, time(), timezone.utc)
    spans: list[list[date]] = []
    for day in sorted(days):
        if spans and day == spans[-1][1]:
            spans[-1][1] = day + timedelta(days=1)
        else:
            spans.append([day, day + timedelta(days=1)])
    return reduce(lambda a, b: a | b, [(column >= F.lit(start(a))) & (column < F.lit(start(b))) for a, b in spans], F.lit(False))


class Landed(Inputs):
    """The input tables with only those landed records that landed before a time, or whose run was on given days."""

    def __init__(self, spark: SparkSession, base_dir: str, before: Column | None = None, days: list[date] | None = None):
        super().__init__(spark, base_dir)
        self.before = before
        self.days = days

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        if name in RUN_TIME and self.before is not None:
            rows = rows.where(F.col(LANDED_TIME[name]) < self.before)
        if name in RUN_TIME and self.days is not None:
            rows = rows.where(on_days(F.col(RUN_TIME[name]), self.days))
        return rows
