"""A history without gaps or overlaps, and the month-end portfolio counted from it.

Versions of one agreement that start on the same day are reduced to one before anything is ordered, so an
agreement has at most one row a day from then on. Windows per agreement are therefore bounded by the
calendar, however often an agreement was loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.history import FROM, KEY, TO, VALUE_COLUMNS
from ledgerline.operators.ordinal import dense_ordinal
from ledgerline.schemas import HISTORY_ATTRS

OPEN_END = dt.date(9999, 12, 31)


def smooth_versions(history: DataFrame) -> DataFrame:
    """One version per agreement and day, without keys: neighbours adjoin, and equal neighbours are merged.

    Of versions starting on one day the last in the order of end and attributes (NULLs last) counts. It
    holds until the next one starts, whatever its own end says; the agreement's last version keeps its end,
    an open one becoming 9999-12-31. Versions without a start are left out.
    """
    # Spark's largest struct has the largest first field: a leading flag puts NULLs last.
    ranked = [part for c in (TO, *HISTORY_ATTRS) for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    daily = history.where(F.col(FROM).isNotNull()).groupBy(KEY, FROM).agg(F.max(F.struct(*ranked)).alias("_last"))
    daily = daily.select(KEY, FROM, *[F.col(f"_last.{c}").alias(c) for c in (TO, *HISTORY_ATTRS)])

    in_time = Window.partitionBy(KEY).orderBy(FROM)
    attrs = F.struct(*HISTORY_ATTRS)
    before = F.lag(attrs).over(in_time)
    own_end = F.greatest(F.coalesce(TO, F.lit(OPEN_END)), F.col(FROM))
    adjoining = daily.select(
        KEY,
        FROM,
        F.coalesce(F.date_sub(F.lead(FROM).over(in_time), 1), own_end).alias(TO),
        *HISTORY_ATTRS,
        (before.isNull() | ~before.eqNullSafe(attrs)).cast("int").alias("_changed"),
    )
    runs = adjoining.withColumn("_run", F.sum("_changed").over(in_time))
    merged = runs.groupBy(KEY, "_run", *HISTORY_ATTRS).agg(F.min(FROM).alias(FROM), F.max(TO).alias(TO))
    return merged.select(*VALUE_COLUMNS)


def smooth_history(history: DataFrame) -> DataFrame:
    """``smooth_versions`` with ``sk``, which numbers the rows 1..N by agreement and start."""
    order = [F.col(KEY).asc_nulls_last(), F.col(FROM).asc()]
    return dense_ordinal(smooth_versions(history), order, name="sk").select("sk", *VALUE_COLUMNS)


def _month(day: Column) -> Column:
    """Months since January of year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end_portfolio(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Agreements in force, their clients and mean rate, per product and month end from ``first`` to ``last``.

    ``versions`` holds at most one version of an agreement on any day. Versions are not repeated for each
    month that they last. Each gives one change when it enters the month ends and one when it leaves; the
    changes are summed per product, client and month, and running totals over at most one row a month give
    the figures. A client counts from its first agreement of a product in force to its last.
    """
    start, stop = first.year * 12 + first.month - 1, last.year * 12 + last.month
    enters = F.greatest(_month(F.col(FROM)), F.lit(start))
    # The first month end not covered is that of the day after the end.
    leaves = F.least(_month(F.date_add(F.least(F.col(TO), F.lit(last)), 1)), F.lit(stop))
    spans = versions.select("product_id", "client_id", "interest_rate", enters.alias("_enters"), leaves.alias("_leaves"))
    steps = F.array(*[F.struct(F.col(c).alias("month"), F.lit(n).alias("n")) for c, n in (("_enters", 1), ("_leaves", -1))])
    changes = (
        spans.where("_enters < _leaves")
        .select("product_id", "client_id", "interest_rate", F.inline(steps))
        .groupBy("product_id", "client_id", "month")
        .agg(
            F.sum("n").alias("agreements"),
            F.sum(F.col("n") * F.coalesce("interest_rate", F.lit(0))).alias("rates"),
            F.sum(F.when(F.col("interest_rate").isNotNull(), F.col("n")).otherwise(0)).alias("rated"),
        )
    )
    held = F.sum("agreements").over(Window.partitionBy("product_id", "client_id").orderBy("month"))
    joined_or_left = (held > 0).cast("int") - (held - F.col("agreements") > 0).cast("int")
    figures = ("agreements", "clients", "rates", "rated")
    monthly = (
        changes.withColumn("clients", F.when(F.col("client_id").isNotNull(), joined_or_left).otherwise(0))
        .groupBy("product_id", "month")
        .agg(*[F.sum(c).alias(c) for c in figures])
    )
    by_month = Window.partitionBy("product_id").orderBy("month")
    totals = monthly.select(
        "product_id",
        "month",
        F.coalesce(F.lead("month").over(by_month), F.lit(stop)).alias("_next"),
        *[F.sum(c).over(by_month).alias(c) for c in figures],
    )
    months = totals.where("agreements > 0 and month < _next").withColumn("month", F.explode(F.expr("sequence(month, _next - 1)")))
    return months.select(
        F.last_day(F.expr("make_date(month div 12, month % 12 + 1, 1)")).alias("month_end"),
        "product_id",
        F.col("agreements").alias("n_agreements"),
        F.col("clients").alias("n_clients"),
        F.when(F.col("rated") > 0, F.col("rates").cast("double") / F.col("rated")).alias("avg_interest_rate"),
    )
