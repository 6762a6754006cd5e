"""Predictive views: which open invoices will be paid late, and when open
invoices will be paid.

Both learn only from facts known when an invoice is posted (vendor, company,
cost centre, expense type, document type, terms, currency, USD amount,
posting month) plus aggregate payment history. Category effects are learned
as smoothed rates and means per category value, by grouped aggregations joined
back by key. The late-payment model takes each invoice's rates from invoices
posted on earlier days only, and combines them with Spark ML logistic
regression, trained distributedly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.workspace import ensure_checkpoint_dir

# Posting date that splits history (before) from hold-out evaluation (after).
HOLDOUT_START = dt.date(2025, 4, 1)
# Statuses of invoices still waiting for payment.
OPEN_STATUSES = ["Open", "Overdue", "Blocked", "In Review", "Partially Paid"]
# Categorical features known at posting time.
CATEGORY_FEATURES = [
    "vendor_num",
    "company_code",
    "cost_center",
    "expense_type",
    "document_type",
    "discount_terms",
    "currency",
]
# What the cash forecast reads of the enriched current state.
FORECAST_COLUMNS = [
    "vendor_num",
    "expense_type",
    "currency",
    "status",
    "posting_date",
    "days_to_pay",
    "outstanding_amount",
    "outstanding_amount_usd",
]
# Pseudo-count pulling a category's rate toward the overall rate.
SMOOTHING = 20.0


def _with_time_features(df: DataFrame) -> DataFrame:
    amount = F.coalesce(F.col("invoice_amount_usd").cast("double"), F.lit(0.0))
    return df.withColumns(
        {
            "_log_amount": F.log1p(F.abs(amount)),
            "_credit": (amount < 0).cast("double"),
            "_month": F.coalesce(F.month("posting_date"), F.lit(0)).cast("double"),
        }
    )


def with_earlier_rates(rows: DataFrame, prefix: str = "_rate_") -> DataFrame:
    """Add, per category, the mean ``_label`` of its rows posted on strictly earlier days.

    Small histories are drawn toward the mean over all categories up to then.
    Rows with a null label teach nothing; rows without a posting date see all.
    """
    earlier = Window.orderBy(F.col("_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)

    def history(key) -> DataFrame:
        # One row for each day and category value.
        days = rows.groupBy(key.alias("_key"), F.col("posting_date").alias("_day")).agg(F.sum("_label").alias("_s"), F.count("_label").alias("_n"))
        window = earlier.partitionBy("_key")
        return days.select("_key", "_day", *[F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in ("_s", "_n")])

    same_day = F.col("posting_date").eqNullSafe(F.col("_day"))
    out = rows.join(history(F.lit(0)), same_day).withColumn("_mean", (F.col("_s") + 1) / (F.col("_n") + 2)).drop("_key", "_day", "_s", "_n")
    for feature in CATEGORY_FEATURES:
        rate = (F.col("_s") + SMOOTHING * F.col("_mean")) / (F.col("_n") + SMOOTHING)
        out = out.join(history(F.col(feature)), same_day & F.col(feature).eqNullSafe(F.col("_key")))
        out = out.withColumn(f"{prefix}{feature}", rate).drop("_key", "_day", "_s", "_n")
    return out.drop("_mean")


def late_payment_model(enriched: DataFrame, holdout_start: dt.date = HOLDOUT_START) -> DataFrame:
    """Late-payment probability for hold-out paid invoices and open invoices.

    Hold-out rows (paid, posted from ``holdout_start``) carry their actual
    outcome for evaluation; open rows carry NULL.
    """
    ensure_checkpoint_dir(enriched.sparkSession)
    paid = (F.col("status") == "Paid") & F.col("payment_date").isNotNull() & F.col("due_date").isNotNull()
    past = paid & (F.col("posting_date") < F.lit(holdout_start))
    held_out = paid & (F.col("posting_date") >= F.lit(holdout_start))
    # Seven encodings and every optimiser pass read these rows: write the columns they use once.
    rows = enriched.where(past | held_out | F.col("status").isin(OPEN_STATUSES)).select(
        "invoice_num",
        "source_file",
        *CATEGORY_FEATURES,
        "invoice_amount_usd",
        "posting_date",
        F.coalesce(held_out, F.lit(False)).alias("is_holdout"),
        F.when(held_out, F.col("late_payment_flag")).alias("actual_late"),
        F.when(past, F.col("late_payment_flag").cast("double")).alias("_label"),
    )
    names = [f"_rate_{f}" for f in CATEGORY_FEATURES] + ["_log_amount", "_credit", "_month"]
    features = VectorAssembler(inputCols=names, outputCol="_features").transform(_with_time_features(with_earlier_rates(rows.checkpoint())))
    features = features.select("invoice_num", "source_file", "is_holdout", "actual_late", "_label", "_features").checkpoint()
    learner = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=25, regParam=0.01, tol=1e-4)
    model = learner.fit(features.where("_label is not null"))
    probability = vector_to_array(F.col("probability")).getItem(1)
    return model.transform(features.where("_label is null")).select(
        "invoice_num",
        "source_file",
        "is_holdout",
        "actual_late",
        F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)).alias("late_probability"),
    )


def roc_auc(scores: DataFrame, label: str = "actual_late", score: str = "late_probability") -> float:
    """Area under the ROC curve of hold-out scores, computed distributedly."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = scores.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(score).alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


def days_to_pay_model(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected days to pay and payment date for each open invoice.

    The forecast for a new invoice starts from the overall mean days to pay
    and moves toward the mean of its expense type and then of its vendor, each
    by how much history backs it (smoothed means). An invoice already open at
    ``as_of`` has outlived the quick payments: to its age comes the time that
    invoices paid later than that still took, scaled to its own forecast. No
    payment is expected before ``as_of``. Open invoices without a posting date
    get no expected date.
    """
    return _with_forecast(enriched, as_of).select(
        "invoice_num",
        "source_file",
        "vendor_num",
        "status",
        "posting_date",
        "predicted_days_to_pay",
        "expected_payment_date",
        "vendor_history_invoices",
    )


def _with_forecast(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """The open invoices, all their columns, with the forecast."""
    history = enriched.where((F.col("status") == "Paid") & F.col("days_to_pay").isNotNull())
    overall = history.agg(F.avg("days_to_pay")).scalar()

    by_type = history.groupBy("expense_type").agg(F.sum("days_to_pay").alias("_s"), F.count(F.lit(1)).alias("_n"))
    type_mean = (F.col("_s") + F.lit(SMOOTHING) * overall) / (F.col("_n") + F.lit(SMOOTHING))
    by_type = by_type.select("expense_type", type_mean.alias("_type_days"))
    open_rows = enriched.where(F.col("status").isin(OPEN_STATUSES)).join(by_type, "expense_type", "left")
    open_rows = open_rows.withColumn("_type_days", F.coalesce(F.col("_type_days"), overall))
    vendor_stats = history.groupBy("vendor_num").agg(F.sum("days_to_pay").alias("_vs"), F.count(F.lit(1)).alias("_vn"))
    joined = open_rows.join(vendor_stats, "vendor_num", "left")
    vn, vs = F.coalesce(F.col("_vn"), F.lit(0)), F.coalesce(F.col("_vs"), F.lit(0))
    fresh = (vs + F.lit(SMOOTHING) * F.col("_type_days")) / (vn + F.lit(SMOOTHING))

    # One row per number of days: the mean further wait of invoices paid later than that.
    per_day = history.groupBy(F.col("days_to_pay").cast("int").alias("_age")).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.orderBy(F.desc("_age")).rowsBetween(Window.unboundedPreceding, -1)
    waits = per_day.where("_age >= 0").select(
        "_age", (F.sum(F.col("_age") * F.col("_n")).over(later) / F.sum("_n").over(later) - F.col("_age")).alias("_wait")
    )
    waits = waits.agg(F.map_from_entries(F.collect_list(F.struct("_age", "_wait"))).alias("waits")).scalar()
    age = F.greatest(F.datediff(F.lit(as_of), "posting_date"), F.lit(0))
    wait = F.coalesce(F.try_element_at(waits, age), F.lit(1.0))
    forecast = F.when(age > 0, age + wait * fresh / F.greatest(overall, F.lit(1.0))).otherwise(fresh)
    expected = F.greatest(F.date_add("posting_date", F.round(forecast).cast("int")), F.lit(as_of))
    return joined.withColumns(
        {
            "predicted_days_to_pay": F.round(forecast, 1),
            "expected_payment_date": F.when(F.col("posting_date").isNotNull(), expected),
            "vendor_history_invoices": vn.cast("bigint"),
        }
    )


def cash_forecast_by_week(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected cash out per week and currency from open balances.

    Takes the enriched current state, one row per invoice, of which it reads
    ``FORECAST_COLUMNS`` several times. Each open invoice
    with a balance counts in the week (Monday) of its expected payment date,
    which never lies before ``as_of``; invoices without an expected date stand
    under a NULL week, so that totals reconcile.
    """
    owing = _with_forecast(current, as_of).where(F.col("outstanding_amount") > 0)
    return (
        owing.groupBy(F.date_trunc("week", F.col("expected_payment_date")).cast("date").alias("week_start"), "currency")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("outstanding_amount").cast("decimal(28,2)").alias("amount"),
            F.sum("outstanding_amount_usd").cast("decimal(28,2)").alias("amount_usd"),
        )
        .orderBy(F.col("week_start").asc_nulls_last(), F.col("currency").asc_nulls_last())
    )
