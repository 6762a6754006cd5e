"""Monthly roll-forward of open payables, from opening to closing balance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SETTINGS, Settings
from ledgerlens.operators.enrich import enrich_row_level

TOTAL = "decimal(28,2)"


def _midnight_after(day: dt.date) -> Column:
    """00:00 UTC of the next day, whatever the session's time zone."""
    start = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(start.timestamp())))


def payables_rollforward(history: DataFrame, month_ends: list[dt.date], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per company and month end, from an invoice state history.

    Each period of an invoice's history is repeated only for the month ends
    that it covers. An invoice counts for the company of its present state.
    A voided invoice, and a missing amount, count as 0.00.
    """
    opening = month_ends[0].replace(day=1) - dt.timedelta(days=1)
    days = [opening, *month_ends]
    closes = F.array(*[F.struct(F.lit(d).alias("month_end"), _midnight_after(d).alias("close"), _midnight_after(p).alias("open")) for p, d in zip([dt.date(1970, 1, 1), *days], days)])
    invoice = Window.partitionBy("invoice_num")
    states = history.withColumns(
        {
            "_company": F.max_by("company_code", "valid_from").over(invoice),
            "_first": F.min("valid_from").over(invoice),
        }
    )
    states = enrich_row_level(states, settings)
    voided = F.coalesce(F.col("status") == "Voided", F.lit(False))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)
    states = states.select(
        F.col("_company").alias("company_code"),
        "_first",
        F.when(voided, F.lit(0)).otherwise(amount("outstanding_amount_usd")).cast(TOTAL).alias("balance"),
        amount("amount_paid_usd").alias("paid"),
        amount("invoice_amount_usd").alias("invoiced"),
        F.filter(closes, lambda c: (F.col("valid_from") < c["close"]) & (F.col("valid_to").isNull() | (F.col("valid_to") >= c["close"]))).alias("covered"),
        F.col("valid_to").isNull().alias("present"),
    )
    at_close = states.select("*", F.explode("covered").alias("at")).select(
        "company_code", "at.month_end", "balance", "paid", F.when(F.col("_first") >= F.col("at.open"), F.col("invoiced")).otherwise(0).cast(TOTAL).alias("invoiced")
    )
    # Every company has a row for every month, even without any invoice then.
    zero = F.lit(0).cast(TOTAL)
    every = history.where("valid_to is null").select("company_code").distinct()
    every = every.select("company_code", F.explode(F.array(*[F.lit(d) for d in days])).alias("month_end"), zero.alias("balance"), zero.alias("paid"), zero.alias("invoiced"))
    totals = at_close.unionByName(every).groupBy("company_code", "month_end").agg(*[F.sum(c).cast(TOTAL).alias(c) for c in ("balance", "paid", "invoiced")])
    by_month = Window.partitionBy("company_code").orderBy("month_end")
    before = lambda c: F.lag(c).over(by_month)
    moved = totals.select(
        "company_code",
        "month_end",
        before("balance").alias("opening_usd"),
        F.col("invoiced").alias("invoiced_usd"),
        (F.col("paid") - before("paid")).cast(TOTAL).alias("paid_usd"),
        F.col("balance").alias("closing_usd"),
    ).where(F.col("month_end") > F.lit(opening))
    other = F.col("closing_usd") - F.col("opening_usd") - F.col("invoiced_usd") + F.col("paid_usd")
    return moved.select("company_code", "month_end", "opening_usd", "invoiced_usd", "paid_usd", other.cast(TOTAL).alias("other_usd"), "closing_usd")
