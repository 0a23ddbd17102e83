"""Structured Streaming ingest of landed feeds into the daily facts.

Every fact row depends only on the runs (or readings) of its own UTC day, so
each micro-batch does two idempotent steps inside ``foreachBatch``:

1. *land*: append the batch's rows to a landing table partitioned by day,
   skipping rows already landed (same ``response_id``, or the same whole row
   for the stub feeds without an id), so a replayed record or a re-run batch
   adds nothing;
2. *recompute*: rebuild the fact for the days the batch touched from
   everything landed for those days, with the batch job's own operators, and
   overwrite just those date partitions.

Rows may arrive in any order and late: a late row re-opens its day, and the
day is rebuilt as the batch job would build it, so the final facts equal the
batch jobs over the whole tables.  Progress lives in the stream checkpoints
(``<warehouse>/streams/<source>``) and the landing tables, so a restart
neither loses nor repeats rows.  The days touched by one batch are collected
to the driver; they are bounded by the calendar, not by the data size.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvlforge.functions.calendar import utc_date
from tvlforge.schemas import ENVELOPE, INPUTS
from tvlforge.sinks.warehouse import Warehouse, null_safe_match

DAY = "landed_day"


class LandingZone:
    """Landing tables below ``<warehouse>/landing``, partitioned by the UTC day of the run or reading."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    def path(self, table: str) -> str:
        return os.path.join(self.wh.root, "landing", table)

    def read(self, table: str, days: list | None = None) -> DataFrame:
        schema = INPUTS[table]
        p = self.path(table)
        jvm = self.spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if not hp.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hp):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(p)
        if days is not None:
            df = df.where(F.col(DAY).isin(days))
        return df.select(*schema.fieldNames())

    def land(self, table: str, batch: DataFrame, time_col: str) -> list:
        """Append rows not landed yet; return the days the batch touched."""
        schema = INPUTS[table]
        rows = batch.select(*schema.fieldNames()).withColumn(DAY, utc_date(F.col(time_col)))
        keys = ("response_id",) if "response_id" in schema.fieldNames() else tuple(schema.fieldNames())
        rows = rows.distinct().checkpoint()  # copies are whole-row equal
        days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
        if not days:
            return []
        landed = self.read(table, days).select(*keys)
        fresh = rows.join(landed, null_safe_match(rows, landed, keys), "left_anti")
        fresh.write.mode("append").partitionBy(DAY).parquet(self.path(table))
        return days


def source_path(data_dir: str, table: str) -> str:
    """Where a streamed table's files arrive: a folder ``<table>/``, or the single ``<table>.parquet`` file.

    A file source watches folders or globs, so a single file is given as a
    glob that matches only itself.
    """
    folder = os.path.join(data_dir, table)
    if os.path.isdir(folder):
        return folder
    return os.path.join(data_dir, f"{table}.parque[t]")


def run_streams(
    spark: SparkSession,
    wh: Warehouse,
    data_dir: str,
    sources: dict[str, str],
    on_days: Callable[[list], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream the source tables (name -> time column) to completion, recomputing touched days after each batch.

    Tables that share the landed-response envelope are read as one unioned
    stream, so a micro-batch carrying several feeds recomputes its days once.
    """
    zone = LandingZone(wh)
    groups: dict[str, list[str]] = {}
    for table in sources:
        shape = "envelope" if INPUTS[table] == ENVELOPE else table
        groups.setdefault(shape, []).append(table)

    for shape, tables in groups.items():
        streams = []
        for table in tables:
            reader = spark.readStream.schema(INPUTS[table])
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            streams.append(reader.parquet(source_path(data_dir, table)).withColumn("_table", F.lit(table)))
        stream = reduce(lambda a, b: a.unionByName(b), streams)

        def fold(batch: DataFrame, batch_id: int, tables=tables) -> None:
            staged = batch.checkpoint()
            days = set()
            for table in tables:
                days.update(zone.land(table, staged.where(F.col("_table") == table), sources[table]))
            if days:
                on_days(sorted(days))

        q = (
            stream.writeStream.foreachBatch(fold)
            .option("checkpointLocation", os.path.join(wh.root, "streams", "+".join(tables)))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
