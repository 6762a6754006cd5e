"""Predictive views evaluated on held-out invoices."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.enrich import enrich_row_level
from ledgerlens.plans.models import (
    CATEGORY_FEATURES,
    HOLDOUT_START,
    OPEN_STATUSES,
    days_to_pay_model,
    late_payment_model,
    roc_auc,
    with_earlier_rates,
)
from ledgerlens.sources import tables
from tests.conftest import data_dir


def test_late_payment_model_ranks_holdout(spark):
    enriched = enrich_row_level(tables.invoices(spark, data_dir("sf0.01")))
    scores = late_payment_model(enriched).persist()
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert scores.where(~F.col("is_holdout") & F.col("actual_late").isNotNull()).count() == 0
    assert roc_auc(scores) >= 0.65
    scores.unpersist()


def test_days_to_pay_forecast_beats_overall_mean(spark):
    enriched = enrich_row_level(tables.invoices(spark, data_dir("sf0.01")))
    start = F.lit(HOLDOUT_START).cast("date")
    history = enriched.where(F.col("posting_date") < start)
    holdout = enriched.where((F.col("posting_date") >= start) & (F.col("status") == "Paid")
                             & F.col("days_to_pay").isNotNull())
    # Score the held-out paid invoices as if they were still open.
    as_open = holdout.withColumn("status", F.lit("Open"))
    model_input = history.unionByName(as_open)
    forecast = days_to_pay_model(model_input, HOLDOUT_START).join(
        holdout.select("invoice_num", "source_file", F.col("days_to_pay").alias("actual")),
        ["invoice_num", "source_file"])
    overall = history.where((F.col("status") == "Paid")).agg(F.avg("days_to_pay")).first()[0]
    errors = forecast.agg(F.avg(F.abs(F.col("predicted_days_to_pay") - F.col("actual"))).alias("model"),
                          F.avg(F.abs(F.lit(overall) - F.col("actual"))).alias("baseline")).first()
    assert errors["model"] < errors["baseline"]
    open_count = enriched.where(F.col("status").isin(OPEN_STATUSES)).count()
    assert days_to_pay_model(enriched, HOLDOUT_START).count() == open_count


def test_cash_forecast_reconciles_with_the_merged_state(spark):
    from ledgerlens import entrypoints as ep

    folder = data_dir("sf0.001")
    merged = enrich_row_level(ep.payment_update_merge(spark, folder).drop("last_update_id"))
    owing = merged.where(F.col("status").isin(OPEN_STATUSES) & (F.col("outstanding_amount") > 0))
    weeks = ep.cash_forecast_by_week(spark, folder).persist()
    assert weeks.agg(F.sum("invoices"), F.sum("amount_usd")).first()[:] == owing.agg(F.count("*"), F.sum("outstanding_amount_usd")).first()[:]
    assert weeks.where("week_start < date'2025-06-30'").count() == 0
    assert weeks.where(F.dayofweek("week_start") != 2).count() == 0


def test_old_open_invoices_are_forecast_from_their_age(spark):
    rows = [(f"P{d}", "Paid", "2025-01-01", d) for d in (10, 20, 30, 90)] + [("A", "Open", "2025-06-30", None), ("B", "Open", "2025-05-31", None)]
    df = spark.createDataFrame([(n, "f", "v", s, "t", p, d) for n, s, p, d in rows], "invoice_num string, source_file string, "
                               "vendor_num string, status string, expense_type string, posting_date string, days_to_pay int")
    df = df.withColumn("posting_date", F.col("posting_date").cast("date"))
    got = {r.invoice_num: r.predicted_days_to_pay for r in days_to_pay_model(df, dt.date(2025, 6, 30)).collect()}
    # New: the mean of all. Open for 30 days: of those paid later than that, one took 60 days more.
    assert got == {"A": 37.5, "B": 90.0}


def test_rates_come_from_earlier_days_only(spark):
    def rates(last_labels):
        # Paid invoices made up for the test: two on the first day, one on the second, two on the third.
        labels = [1.0, 0.0, 1.0, *last_labels]
        rows = [(i, *["x"] * len(CATEGORY_FEATURES), dt.date(2025, 1, day), y) for i, (day, y) in enumerate(zip([1, 1, 2, 3, 3], labels))]
        names = ", ".join(f"{c} string" for c in CATEGORY_FEATURES)
        df = spark.createDataFrame(rows, f"id int, {names}, posting_date date, _label double")
        return {r.id: round(r._rate_vendor_num, 4) for r in with_earlier_rates(df).collect()}

    # Third day: 2 of 3 so far, drawn toward (2 + 1) / (3 + 2) by 20 pseudo rows.
    assert rates([0.0, 0.0]) == rates([1.0, 1.0]) == {0: 0.5, 1: 0.5, 2: 0.5, 3: 0.6087, 4: 0.6087}


def test_cash_forecast_works_out_the_current_state_once(spark, tmp_path):
    from ledgerlens import entrypoints as ep

    # A path of its own: a result that is still cached names no files.
    (tmp_path / "tables").symlink_to(data_dir("sf0.001"))
    files = ep.cash_forecast_by_week(spark, str(tmp_path / "tables")).inputFiles()
    assert files and all("/cash_forecast/" in file for file in files)
