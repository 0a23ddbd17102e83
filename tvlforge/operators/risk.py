"""Risk metrics over the stored facts: TVL volatility and whale concentration.

Both are computed for every registry protocol in one aggregation (no loop
over protocols).  Top-k sums filter ``row_number() <= k`` so that Spark
trims every group to k rows on the map side before shuffling, which keeps a
protocol holding most of the rows from landing whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvlforge.functions.numbers import let
from tvlforge.schemas import MONEY, TVL

VOLATILITY = "tvl_volatility"
CONCENTRATION = "whale_concentration_pct"
SOURCE = "Internal Calculation"


def _date(d: date | str | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def trailing_days(tvl: DataFrame, as_of: date | str | Column, days: int = 7) -> DataFrame:
    """Rows dated after ``as_of - days`` and not after ``as_of``."""
    a = _date(as_of)
    return tvl.where((F.col("snapshot_date") > F.date_sub(a, days)) & (F.col("snapshot_date") <= a))


def tvl_volatility(tvl: DataFrame, protocol_registry: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per registry protocol: rows in the window and the sample standard deviation of tvl_usd (0 below 2 rows)."""
    stats = trailing_days(tvl, as_of, days).groupBy("protocol_name").agg(
        F.count(F.lit(1)).alias("rows"), F.stddev_samp(F.col("tvl_usd").cast("double")).alias("sd")
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return protocol_registry.select("protocol_name").join(stats, "protocol_name", "left").select(
        "protocol_name",
        rows.alias("rows"),
        F.when(rows < 2, F.lit(0.0)).otherwise(F.col("sd")).cast("double").alias("tvl_volatility"),
    )


def wallet_totals(wallets: DataFrame, protocol_registry: DataFrame, as_of) -> DataFrame:
    """Per registry protocol: stored wallet rows up to ``as_of`` and their exact total balance."""
    stats = wallets.where(F.col("snapshot_date") <= _date(as_of)).groupBy("protocol_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("balance_usd").alias("total")
    )
    return protocol_registry.select("protocol_name").join(stats, "protocol_name", "left").select(
        "protocol_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("total"), F.lit(0)).cast(TVL).alias("total_balance_usd"),
    )


def _top_k(rows: DataFrame, k: int, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("balance_usd").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def top_k_balance_sum(wallets: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Per protocol with rows up to ``as_of``: rows used (at most k) and the exact sum of its k largest balances."""
    rows = wallets.where(F.col("snapshot_date") <= _date(as_of)).select("protocol_name", "balance_usd")
    top = _top_k(rows, k, ["protocol_name"])
    return top.groupBy("protocol_name").agg(
        F.count(F.lit(1)).alias("rows_used"), F.sum("balance_usd").cast(TVL).alias("top_k_sum")
    )


def _concentration(top: Column, total: Column) -> Column:
    return F.when(total.isNull() | (total <= 0), F.lit(0.0)).otherwise(
        F.lit(100.0) * top.cast("double") / total.cast("double")
    )


def whale_concentration(wallets: DataFrame, protocol_registry: DataFrame, as_of, k: int = 10, scope: str = "all") -> DataFrame:
    """Per registry protocol: 100 x (sum of its k largest balance rows) / (sum of all its rows).

    ``scope='all'`` uses every stored day up to ``as_of`` (a wallet counts once
    per day); ``scope='latest'`` only the protocol's newest such day.
    """
    rows = wallets.where(F.col("snapshot_date") <= _date(as_of)).select("protocol_name", "snapshot_date", "balance_usd")
    if scope == "latest":
        newest = rows.groupBy("protocol_name").agg(F.max("snapshot_date").alias("snapshot_date"))
        rows = rows.join(newest, ["protocol_name", "snapshot_date"], "left_semi")
    elif scope != "all":
        raise ValueError(scope)
    totals = rows.groupBy("protocol_name").agg(F.sum("balance_usd").alias("total"))
    tops = _top_k(rows, k, ["protocol_name"]).groupBy("protocol_name").agg(F.sum("balance_usd").alias("top"))
    return (
        protocol_registry.select("protocol_name")
        .join(totals, "protocol_name", "left")
        .join(tops, "protocol_name", "left")
        .select("protocol_name", _concentration(F.col("top"), F.col("total")).alias(CONCENTRATION))
    )


def metric_rows(wide: DataFrame, date_col: str) -> DataFrame:
    """Unpivot the two metric columns into (metric_name, metric_value) rows of the risk fact."""
    long = wide.unpivot(["protocol_name", date_col], [VOLATILITY, CONCENTRATION], "metric_name", "metric_value")
    return long.select(
        "protocol_name",
        F.col(date_col).alias("snapshot_date"),
        "metric_name",
        F.col("metric_value").try_cast(MONEY).alias("metric_value"),
        F.lit(SOURCE).alias("data_source"),
    )


def risk_metrics(tvl: DataFrame, wallets: DataFrame, protocol_registry: DataFrame, as_of, window_days: int = 7, k: int = 10) -> DataFrame:
    """Both metrics for every registry protocol as of one day, as risk-fact rows."""
    a = _date(as_of)
    vol = tvl_volatility(tvl, protocol_registry, a, window_days).select("protocol_name", VOLATILITY)
    conc = whale_concentration(wallets, protocol_registry, a, k)
    wide = vol.join(conc, "protocol_name").withColumn("as_of", a)
    return metric_rows(wide, "as_of")


def risk_history(
    tvl: DataFrame,
    wallets: DataFrame,
    protocol_registry: DataFrame,
    date_from,
    date_to,
    window_days: int = 7,
    k: int = 10,
) -> DataFrame:
    """Both metrics for every registry protocol and every day of a range, each day seeing data up to itself.

    Work grows with the stored rows plus the days.  A day's TVL rows become one count, mean and
    squared deviation, which are combined over the window.  Its ``k`` largest balances are merged
    into the ``k`` best so far, which are carried from day to day.
    """
    lo, hi = _date(date_from), _date(date_to)
    # A reversed range is empty (a bare sequence would count down).
    grid = protocol_registry.select("protocol_name", F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("as_of"))
    moments = daily_moments(tvl.where((F.col("snapshot_date") <= hi) & (F.col("snapshot_date") > F.date_sub(lo, window_days))))
    tops = running_top(wallets.where(F.col("snapshot_date") <= hi), k)
    both = grid.unionByName(moments, allowMissingColumns=True).unionByName(tops, allowMissingColumns=True)
    days = both.groupBy("protocol_name", "as_of").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("moments", "top", "total")])
    order = Window.partitionBy("protocol_name").orderBy(F.unix_date("as_of"))
    recent = F.collect_list("moments").over(order.rangeBetween(1 - window_days, 0))
    last = lambda c: F.last(c, ignorenulls=True).over(order).alias(c)
    days = days.select("protocol_name", "as_of", recent.alias("recent"), last("top"), last("total"))
    return days.join(grid, ["protocol_name", "as_of"], "left_semi").select(
        "protocol_name", "as_of", combined_deviation(F.col("recent")).alias(VOLATILITY),
        _concentration(F.col("top"), F.col("total")).cast("double").alias(CONCENTRATION),
    )


def daily_moments(tvl: DataFrame) -> DataFrame:
    """``protocol_name, as_of, moments``: count, mean and sum of squared deviations of each day's TVL rows."""
    v = F.col("tvl_usd").cast("double")
    moments = F.struct(F.count(v).cast("double").alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"))
    return tvl.groupBy("protocol_name", F.col("snapshot_date").alias("as_of")).agg(moments.alias("moments"))


def combined_deviation(moments: Column) -> Column:
    """Sample standard deviation of all rows behind an array of daily moments; 0 for fewer than two rows."""
    total = lambda f: F.aggregate(moments, F.lit(0.0), lambda a, m: a + f(m))
    n = total(lambda m: m["n"])

    def deviation(mean: Column) -> Column:
        squares = total(lambda m: m["squares"] + m["n"] * (m["mean"] - mean) * (m["mean"] - mean))
        return F.sqrt(squares / (n - 1))

    return F.when(n < 2, F.lit(0.0)).otherwise(let(total(lambda m: m["n"] * m["mean"]) / n, deviation))


def running_top(wallets: DataFrame, k: int) -> DataFrame:
    """Per protocol and day with wallet rows: the sum of its ``k`` largest balances so far (``top``) and of all (``total``)."""
    w = wallets.select("protocol_name", "snapshot_date", "balance_usd")
    tops = _top_k(w, k, ["protocol_name", "snapshot_date"]).groupBy("protocol_name", "snapshot_date").agg(F.collect_list("balance_usd").alias("tops"))
    sums = w.groupBy("protocol_name", "snapshot_date").agg(F.sum("balance_usd").cast(TVL).alias("sum"))
    # One row per protocol: k balances and a sum for each of its days.
    days = tops.join(sums, ["protocol_name", "snapshot_date"]).groupBy("protocol_name").agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "tops", "sum"))).alias("days"))
    best = f"array<{MONEY.simpleString()}>"
    start = F.struct(F.array().cast(best).alias("best"), F.array().cast(f"array<struct<as_of: date, best: {best}>>").alias("seen"))

    def add(state: Column, day: Column) -> Column:
        merged = F.slice(F.sort_array(F.concat(state["best"], day["tops"]), asc=False), 1, k)
        return let(merged, lambda b: F.struct(b.alias("best"), F.concat(state["seen"], F.array(F.struct(day["snapshot_date"].alias("as_of"), b.alias("best")))).alias("seen")))

    carried = days.select("protocol_name", F.inline(F.aggregate("days", start, add, lambda s: s["seen"])))
    order = Window.partitionBy("protocol_name").orderBy("snapshot_date")
    totals = sums.select("protocol_name", F.col("snapshot_date").alias("as_of"), F.sum("sum").over(order).cast(TVL).alias("total"))
    top = F.aggregate("best", F.lit(0).cast(TVL), lambda a, b: (a + b).cast(TVL))
    return carried.select("protocol_name", "as_of", top.alias("top")).join(totals, ["protocol_name", "as_of"])
