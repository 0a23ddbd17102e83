"""Read-side queries over the stored facts and the shapes the read endpoints return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvlforge.functions.calendar import iso_utc_midnight, utc_date, utc_midnight
from tvlforge.functions.patterns import name_matches, same_name_ignoring_case
from tvlforge.operators.ordering import with_position
from tvlforge.operators.risk import tvl_volatility, whale_concentration
from tvlforge.operators.tvl import MANUAL_SOURCE, OVERALL
from tvlforge.schemas import TVL

TVL_STORED = ["protocol_name", "asset_symbol", "snapshot_date", "address", "tvl_usd", "data_source"]


def _bounded(df: DataFrame, date_from, date_to, col: str = "snapshot_date") -> DataFrame:
    if date_from is not None:
        df = df.where(F.col(col) >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col(col) <= F.lit(date_to).cast("date"))
    return df


def warehouse_scan(tvl: DataFrame, protocol_name: str | Column, date_from=None, date_to=None) -> DataFrame:
    """Stored TVL rows of one protocol (exact name) in an inclusive date range."""
    name = protocol_name if isinstance(protocol_name, Column) else F.lit(protocol_name)
    return _bounded(tvl.where(F.col("protocol_name") == name), date_from, date_to).select(*TVL_STORED)


def protocol_name_match(protocol_registry: DataFrame, pattern: str) -> DataFrame:
    """Registry protocols whose whole name matches a ``%``/``_`` pattern, ignoring case."""
    return protocol_registry.where(name_matches(F.col("protocol_name"), pattern)).select("protocol_name")


def dimension_semi_join(tvl: DataFrame, protocol_registry: DataFrame, segment: str | Column, date_from=None, date_to=None) -> DataFrame:
    """Stored TVL rows of protocols in one segment within a date range; rows are never multiplied."""
    seg = segment if isinstance(segment, Column) else F.lit(segment)
    protos = protocol_registry.where(F.col("protocol_segment") == seg).select("protocol_name")
    return _bounded(tvl, date_from, date_to).join(protos, "protocol_name", "left_semi").select(*TVL_STORED)


def tvl_time_series(tvl: DataFrame, pattern: str) -> DataFrame:
    """Every stored TVL row of the matching protocols, oldest first, numbered from 1."""
    rows = tvl.where(name_matches(F.col("protocol_name"), pattern)).select(
        "protocol_name", "snapshot_date", "address", "asset_symbol", "tvl_usd"
    )
    order = [
        F.col("snapshot_date").asc(),
        F.col("protocol_name").asc_nulls_first(),
        F.col("address").asc_nulls_first(),
        F.col("asset_symbol").asc_nulls_first(),
        F.col("tvl_usd").asc_nulls_first(),
    ]
    ranked = with_position(rows, order)
    return ranked.select(
        "position", "protocol_name", utc_midnight(F.col("snapshot_date")).alias("ts"), "address", "asset_symbol", "tvl_usd"
    )


def tvl_series_response(series: DataFrame, pattern: str) -> DataFrame:
    """The chart endpoint's body: one row (pattern, points in position order), none without points."""
    points = series.groupBy().agg(
        F.collect_list(
            F.struct(
                F.col("position"),
                iso_utc_midnight(utc_date(F.col("ts"))).alias("timestamp"),
                F.col("tvl_usd").cast("double").alias("tvl"),
            )
        ).alias("p")
    )
    return points.where(F.size("p") > 0).select(
        F.lit(pattern).alias("pattern"),
        F.transform(F.array_sort("p"), lambda e: F.struct(e["timestamp"].alias("timestamp"), e["tvl"].alias("tvl"))).alias(
            "points"
        ),
    )


def recent_risk_metrics(risk_rows: DataFrame, name: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` risk rows of one protocol (name compared ignoring case on both sides)."""
    rows = risk_rows.where(same_name_ignoring_case(F.col("protocol_name"), name))
    top = rows.orderBy(F.col("snapshot_date").desc(), F.col("metric_name").asc()).limit(limit)
    ranked = top.select(
        F.row_number().over(
            Window.orderBy(F.col("snapshot_date").desc(), F.col("metric_name").asc())
        ).alias("position"),
        "metric_name",
        F.col("metric_value").cast("double").alias("metric_value"),
        utc_midnight(F.col("snapshot_date")).alias("ts"),
        "snapshot_date",
    )
    return ranked.select(F.col("position").cast("int").alias("position"), "metric_name", "metric_value", "ts", "snapshot_date")


def risk_metrics_response(recent: DataFrame, name: str) -> DataFrame:
    """The risk endpoint's body: one row (protocol, metrics in position order), none without rows."""
    m = recent.groupBy().agg(
        F.collect_list(
            F.struct(
                "position",
                F.col("metric_name").alias("metric"),
                F.col("metric_value").alias("value"),
                iso_utc_midnight(F.col("snapshot_date")).alias("timestamp"),
            )
        ).alias("m")
    )
    return m.where(F.size("m") > 0).select(
        F.lit(name).alias("protocol"),
        F.transform(
            F.array_sort("m"),
            lambda e: F.struct(e["metric"].alias("metric"), e["value"].alias("value"), e["timestamp"].alias("timestamp")),
        ).alias("metrics"),
    )


def latest_tvl(tvl: DataFrame) -> DataFrame:
    """Per protocol the newest stored row.

    Within the newest day: non-Manual rows first, then Overall, then address,
    asset (nulls first) ascending, then the larger value.
    """
    order = F.struct(
        (-F.unix_date("snapshot_date")).alias("d"),
        F.coalesce(F.col("data_source") == "Manual", F.lit(False)).alias("manual"),
        (~F.coalesce(F.col("address") == OVERALL, F.lit(False))).alias("not_total"),
        F.col("address").alias("a"),
        F.col("asset_symbol").alias("s"),
        (-F.col("tvl_usd")).alias("v"),
    )
    row = F.struct(*[F.col(c) for c in TVL_STORED])
    return tvl.groupBy("protocol_name").agg(F.min_by(row, order).alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in TVL_STORED])


def known_pool_addresses(tvl: DataFrame, protocol_name: str | Column, limit: int = 50) -> DataFrame:
    """Up to ``limit`` distinct stored addresses of a protocol (Overall left out), ascending, numbered from 1."""
    name = protocol_name if isinstance(protocol_name, Column) else F.lit(protocol_name)
    addrs = (
        tvl.where((F.col("protocol_name") == name) & F.col("address").isNotNull() & (F.col("address") != OVERALL))
        .select("address")
        .distinct()
        .orderBy("address")
        .limit(limit)
    )
    return addrs.select(F.row_number().over(Window.orderBy("address")).cast("int").alias("position"), "address")


def tvl_daily_change(tvl: DataFrame) -> DataFrame:
    """Per protocol and stored day its Overall total beside the previous stored day's, with the change.

    Where a day holds several Overall rows, the one a reader would see is used:
    non-Manual first, then the larger value.  The window runs over one
    protocol's days, which the calendar bounds.
    """
    totals = tvl.where(F.col("address") == OVERALL)
    order = F.struct(
        F.coalesce(F.col("data_source") == "Manual", F.lit(False)).alias("manual"), (-F.col("tvl_usd")).alias("v")
    )
    daily = totals.groupBy("protocol_name", "snapshot_date").agg(F.min_by("tvl_usd", order).alias("tvl_usd"))
    w = Window.partitionBy("protocol_name").orderBy("snapshot_date")
    prev = daily.withColumn("previous_date", F.lag("snapshot_date").over(w)).withColumn(
        "previous_tvl_usd", F.lag("tvl_usd").over(w)
    )
    # decimal(38,8) - decimal(38,8) would lose a place of scale; (37,8) operands keep it exact.
    change = (F.col("tvl_usd").cast("decimal(37,8)") - F.col("previous_tvl_usd").cast("decimal(37,8)")).cast("decimal(38,8)")
    pct = F.when(
        F.col("previous_tvl_usd") != 0,
        F.lit(100.0) * (F.col("tvl_usd").cast("double") - F.col("previous_tvl_usd").cast("double")) / F.col("previous_tvl_usd").cast("double"),
    )
    return prev.select(
        "protocol_name", "snapshot_date", "tvl_usd", "previous_date", "previous_tvl_usd", change.alias("change_usd"), pct.alias("change_pct")
    )


def protocol_overview(tvl: DataFrame, wallets: DataFrame, protocol_registry: DataFrame, as_of) -> DataFrame:
    """One row per registry protocol: its newest TVL up to ``as_of`` and both risk metrics.

    The newest day's TVL is its largest total that a feed reported, else the sum of its address rows.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    total = F.coalesce(F.col("address") == OVERALL, F.lit(False))
    reported = total & ~F.coalesce(F.col("data_source") == MANUAL_SOURCE, F.lit(False))
    per_day = tvl.where(F.col("snapshot_date") <= day).groupBy("protocol_name", "snapshot_date").agg(
        F.max(F.when(reported, F.col("tvl_usd"))).alias("reported"), F.sum(F.when(~total, F.col("tvl_usd"))).alias("summed")
    )
    value = F.coalesce("reported", "summed", F.lit(0)).cast(TVL)
    newest = per_day.groupBy("protocol_name").agg(F.max("snapshot_date").alias("tvl_date"), F.max_by(value, "snapshot_date").alias("tvl_usd"))
    return (
        protocol_registry.select("protocol_name")
        .join(newest, "protocol_name", "left")
        .join(tvl_volatility(tvl, protocol_registry, day).drop("rows"), "protocol_name")
        .join(whale_concentration(wallets, protocol_registry, day), "protocol_name")
    )
