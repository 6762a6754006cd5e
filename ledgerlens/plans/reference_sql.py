"""DuckDB reference SQL for the reports, KPIs and dashboard datasets.

Each constant states what one query returns, over ``ap_data`` (enriched
invoices, see :func:`ledgerlens.sqlref.over_enriched`). Tests run them and
compare with the Spark operators.
"""

import datetime as _dt

from ledgerlens.sqlref import enriched_invoices_sql, pct, ratio

LATE_PAYMENT_FREQUENCY_SQL = f"""
SELECT vendor_name AS vendor, count(*) AS total_paid,
       CAST(count_if(late_payment_flag) AS BIGINT) AS paid_late,
       {pct("count_if(late_payment_flag)", "count(*)", 1)} AS late_rate_pct,
       {ratio("sum(days_to_pay)", "count(days_to_pay)", 1)} AS avg_days_to_pay
FROM ap_data WHERE status = 'Paid'
GROUP BY vendor_name HAVING count_if(late_payment_flag) > 0
ORDER BY late_rate_pct DESC NULLS LAST, vendor NULLS LAST
"""

DAYS_TO_PAY_BY_EXPENSE_SQL = f"""
SELECT expense_type, count(*) AS paid_invoices,
       {ratio("sum(days_to_pay)", "count(days_to_pay)", 1)} AS avg_days_to_pay,
       CAST(min(days_to_pay) AS INTEGER) AS fastest, CAST(max(days_to_pay) AS INTEGER) AS slowest
FROM ap_data WHERE status = 'Paid' AND days_to_pay IS NOT NULL
GROUP BY expense_type
ORDER BY avg_days_to_pay NULLS LAST, expense_type NULLS LAST
"""

OVERDUE_BY_COST_CENTER_SQL = f"""
SELECT cost_center, count(*) AS overdue_invoices,
       CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS overdue_exposure_usd,
       {ratio("sum(days_past_due)", "count(days_past_due)", 1)} AS avg_days_past_due,
       CAST(max(days_past_due) AS INTEGER) AS oldest_days
FROM ap_data WHERE is_overdue
GROUP BY cost_center
ORDER BY overdue_exposure_usd DESC NULLS LAST, cost_center NULLS LAST
"""

PARETO_VENDOR_SPEND_SQL = f"""
WITH totals AS (
    SELECT vendor_name AS vendor, CAST(sum(invoice_amount_usd) AS DECIMAL(28,2)) AS total_spend_usd
    FROM ap_data GROUP BY vendor_name
), framed AS (
    SELECT vendor, total_spend_usd,
           CAST(sum(total_spend_usd) OVER () * 100 AS HUGEINT) AS grand_cents,
           CAST(sum(total_spend_usd) OVER (ORDER BY total_spend_usd DESC NULLS LAST
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS cum_cents
    FROM totals
), scored AS (
    SELECT vendor, total_spend_usd,
           {pct("total_spend_usd * 100", "grand_cents", 2)} AS spend_pct,
           CASE WHEN total_spend_usd IS NULL AND grand_cents <> 0 THEN 100.0
                ELSE {pct("cum_cents", "grand_cents", 2)} END AS cumulative_pct
    FROM framed
)
SELECT vendor, total_spend_usd, spend_pct, cumulative_pct,
       CASE WHEN cumulative_pct <= 80 THEN 'Yes' ELSE 'No' END AS in_top_80
FROM scored
ORDER BY total_spend_usd DESC NULLS LAST, vendor NULLS LAST
"""

MISSED_DISCOUNT_BY_VENDOR_SQL = """
SELECT vendor_name AS vendor, count(*) AS eligible_invoices,
       CAST(count_if(discount_captured_calc) AS BIGINT) AS captured,
       CAST(count_if(discount_missed_calc) AS BIGINT) AS missed,
       CAST(sum(captured_discount_value) AS DECIMAL(28,2)) AS value_captured_usd,
       CAST(sum(missed_discount_value) AS DECIMAL(28,2)) AS value_missed_usd
FROM ap_data WHERE is_discount_eligible
GROUP BY vendor_name
ORDER BY value_missed_usd DESC NULLS LAST, vendor NULLS LAST
"""

ON_TIME_BY_PAYMENT_METHOD_SQL = f"""
SELECT payment_method, count(*) AS total_invoices,
       CAST(count_if(NOT late_payment_flag) AS BIGINT) AS on_time,
       CAST(count_if(late_payment_flag) AS BIGINT) AS late,
       {pct("count_if(NOT late_payment_flag)", "count(*)", 1)} AS on_time_rate_pct,
       {ratio("sum(days_to_pay)", "count(days_to_pay)", 1)} AS avg_days_to_pay
FROM ap_data
WHERE status = 'Paid' AND payment_method IS NOT NULL AND payment_method <> ''
GROUP BY payment_method
ORDER BY on_time_rate_pct DESC NULLS LAST, payment_method NULLS LAST
"""

LONGEST_BLOCKED_INVOICES_SQL = """
SELECT invoice_num AS invoice, vendor_name AS vendor, expense_type,
       invoice_amount_usd AS amount_usd, posting_date AS posted,
       days_open_as_of_snapshot AS days_blocked, urgency_level AS urgency
FROM ap_data WHERE status = 'Blocked'
ORDER BY days_blocked DESC NULLS LAST, invoice NULLS LAST
"""

EXCEPTION_SUMMARY_SQL = f"""
SELECT issue_type, urgency_level AS urgency, count(*) AS invoice_count,
       CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS total_exposure_usd,
       {ratio("sum(days_open_as_of_snapshot)", "count(days_open_as_of_snapshot)", 1)} AS avg_days_open
FROM ap_data WHERE is_exception AND issue_type IS NOT NULL
GROUP BY issue_type, urgency_level
ORDER BY CASE urgency WHEN 'Red' THEN 0 WHEN 'Amber' THEN 1 WHEN 'Yellow' THEN 2 ELSE 3 END,
         total_exposure_usd DESC NULLS LAST, issue_type NULLS LAST
"""

KPI_MEASURES = f"""
       count(*) AS total_invoices,
       CAST(coalesce(sum(invoice_amount_usd), 0) AS DECIMAL(28,2)) AS total_spend_usd,
       CAST(count_if(is_overdue) AS BIGINT) AS overdue_invoices,
       CAST(coalesce(sum(CASE WHEN is_overdue THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2))
           AS overdue_exposure_usd,
       {ratio("sum(days_to_pay)", "count(days_to_pay)", 1)} AS avg_days_to_pay,
       CAST(count_if(is_discount_eligible) AS BIGINT) AS discount_eligible,
       CAST(count_if(discount_captured_calc) AS BIGINT) AS discounts_captured,
       CAST(count_if(discount_missed_calc) AS BIGINT) AS discounts_missed,
       CAST(count_if(discount_captured_calc) + count_if(discount_missed_calc) AS BIGINT) AS discount_matured,
       {pct("count_if(discount_captured_calc)", "count_if(discount_captured_calc) + count_if(discount_missed_calc)", 0)}
           AS discount_capture_rate_pct,
       CAST(coalesce(sum(missed_discount_value), 0) AS DECIMAL(28,2)) AS missed_discount_usd,
       CAST(count_if(is_po_based) AS BIGINT) AS po_based,
       CAST(count_if(first_pass_match) AS BIGINT) AS first_pass_matches,
       {pct("count_if(first_pass_match)", "count_if(is_po_based)", 0)} AS first_pass_rate_pct,
       CAST(count_if(is_exception) AS BIGINT) AS total_exceptions
"""

KPI_SUMMARY_SQL = f"SELECT {KPI_MEASURES} FROM ap_data"

CURRENCY_MIX_SQL = """
SELECT currency, count(*) AS invoice_count
FROM ap_invoices WHERE currency IS NOT NULL
GROUP BY currency ORDER BY invoice_count DESC, currency
"""

MONTHLY_INVOICE_VOLUME_SQL = """
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS posting_month,
       strftime(CAST(date_trunc('month', posting_date) AS DATE), '%b %Y') AS month_label,
       count(*) AS invoices, CAST(sum(invoice_amount_usd) AS DECIMAL(28,2)) AS spend_usd
FROM ap_data GROUP BY 1 ORDER BY posting_month NULLS LAST
"""

VENDOR_ACTIVITY_SQL = """
SELECT vendor_num, vendor_name, count(*) AS invoices,
       CAST(sum(invoice_amount_usd) AS DECIMAL(28,2)) AS spend_usd,
       CAST(sum(amount_paid_usd) AS DECIMAL(28,2)) AS paid_usd,
       CAST(sum(CASE WHEN status IS DISTINCT FROM 'Voided' THEN outstanding_amount_usd END) AS DECIMAL(28,2))
           AS open_balance_usd,
       CAST(count_if(is_exception) AS BIGINT) AS exceptions
FROM ap_data GROUP BY vendor_num, vendor_name
ORDER BY spend_usd DESC NULLS LAST, vendor_num NULLS LAST, vendor_name NULLS LAST
"""

AGING_SUMMARY_SQL = """
SELECT aging_bucket, count(*) AS invoices, CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS outstanding_usd
FROM ap_data WHERE status IS DISTINCT FROM 'Voided' AND outstanding_amount > 0
GROUP BY aging_bucket
ORDER BY list_position(['Current', '0-30 Days', '31-60 Days', '61-90 Days', '90+ Days'], aging_bucket)
"""

PAYMENT_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS invoices, CAST(sum(invoice_amount_usd) AS DECIMAL(28,2)) AS amount_usd,
       CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS outstanding_usd
FROM ap_data GROUP BY status ORDER BY invoices DESC, status NULLS LAST
"""

OVERDUE_EXPOSURE_SQL = """
SELECT vendor_name AS vendor, count(*) AS overdue_invoices,
       CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS exposure_usd,
       CAST(max(days_past_due) AS INTEGER) AS oldest_days_past_due
FROM ap_data WHERE is_overdue GROUP BY vendor_name
ORDER BY exposure_usd DESC NULLS LAST, vendor NULLS LAST
"""

ON_TIME_PERFORMANCE_SQL = f"""
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS posting_month, count(*) AS paid,
       CAST(count(*) - count_if(late_payment_flag) AS BIGINT) AS on_time,
       CAST(count_if(late_payment_flag) AS BIGINT) AS late,
       {pct("count(*) - count_if(late_payment_flag)", "count(*)", 1)} AS on_time_rate_pct,
       {ratio("sum(days_to_pay)", "count(days_to_pay)", 1)} AS avg_days_to_pay
FROM ap_data WHERE status = 'Paid' GROUP BY 1 ORDER BY posting_month NULLS LAST
"""

REVIEW_BLOCKED_MONITOR_SQL = """
SELECT invoice_num, vendor_name, status, blocked_over_30_days, in_review_over_15_days, issue_type,
       urgency_level, days_open_as_of_snapshot, outstanding_amount_usd
FROM ap_data WHERE status IN ('Blocked', 'In Review')
ORDER BY urgency_sort, days_open_as_of_snapshot DESC NULLS LAST, invoice_num
"""

AGING_BY_VENDOR_SQL = """
WITH sums AS (
    SELECT vendor_num,
        CAST(coalesce(sum(CASE WHEN aging_bucket = 'Current' THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2)) AS current_usd,
        CAST(coalesce(sum(CASE WHEN aging_bucket = '0-30 Days' THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2)) AS days_0_30_usd,
        CAST(coalesce(sum(CASE WHEN aging_bucket = '31-60 Days' THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2)) AS days_31_60_usd,
        CAST(coalesce(sum(CASE WHEN aging_bucket = '61-90 Days' THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2)) AS days_61_90_usd,
        CAST(coalesce(sum(CASE WHEN aging_bucket = '90+ Days' THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2)) AS days_90_plus_usd,
        count(*) AS open_invoices
    FROM ap_data WHERE status IS DISTINCT FROM 'Voided' AND outstanding_amount > 0
    GROUP BY vendor_num
)
SELECT vendor_num, current_usd, days_0_30_usd, days_31_60_usd, days_61_90_usd, days_90_plus_usd,
       CAST(current_usd + days_0_30_usd + days_31_60_usd + days_61_90_usd + days_90_plus_usd AS DECIMAL(28,2))
           AS total_open_usd,
       open_invoices
FROM sums ORDER BY total_open_usd DESC, vendor_num NULLS LAST
"""

AGING_ROLLUP_SQL = """
SELECT CAST(CASE grouping(company_code, cost_center, aging_bucket)
            WHEN 0 THEN 0 WHEN 2 THEN 1 WHEN 6 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       company_code, cost_center, aging_bucket, count(*) AS invoices,
       CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS outstanding_usd
FROM ap_data WHERE status IS DISTINCT FROM 'Voided' AND outstanding_amount > 0
GROUP BY GROUPING SETS ((company_code, cost_center, aging_bucket), (company_code, aging_bucket), (aging_bucket), ())
ORDER BY grouping_level, company_code, cost_center, aging_bucket
"""

CURRENCY_EXPOSURE_SQL = """
SELECT currency, fx_rate_used, count(*) AS invoices,
       CAST(sum(outstanding_amount) AS DECIMAL(28,2)) AS outstanding_amount,
       CAST(sum(outstanding_amount_usd) AS DECIMAL(28,2)) AS outstanding_usd
FROM ap_data WHERE status IS DISTINCT FROM 'Voided' AND outstanding_amount > 0
GROUP BY currency, fx_rate_used
ORDER BY outstanding_usd DESC NULLS LAST, currency NULLS LAST
"""

MONTHLY_SPEND_BY_CURRENCY_SQL = """
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS posting_month, currency, count(*) AS invoices,
       CAST(sum(invoice_amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(invoice_amount_usd) AS DECIMAL(28,2)) AS amount_usd
FROM ap_data GROUP BY 1, 2 ORDER BY posting_month NULLS LAST, currency NULLS LAST
"""

PAYMENTS_BY_DAY_SQL = """
SELECT payment_date, payment_method, count(*) AS invoices,
       CAST(sum(amount_paid_usd) AS DECIMAL(28,2)) AS paid_usd
FROM ap_data WHERE status IN ('Paid', 'Partially Paid') AND payment_date IS NOT NULL
GROUP BY payment_date, payment_method ORDER BY payment_date, payment_method NULLS LAST
"""

PENDING_DISCOUNTS_SQL = """
SELECT invoice_num, source_file, vendor_num, discount_due_date,
       CAST(discount_due_date - DATE '2025-06-30' AS INTEGER) AS days_left,
       CAST(round(discount_amount * fx_rate_used, 2) AS DECIMAL(18,2)) AS discount_value_usd
FROM ap_data
WHERE is_discount_eligible AND NOT discount_captured_calc AND NOT discount_missed_calc
  AND discount_due_date >= DATE '2025-06-30'
"""

TOP_OVERDUE_PER_VENDOR_SQL = """
SELECT vendor_num, rank, invoice_num, source_file, days_past_due, outstanding_amount_usd FROM (
    SELECT vendor_num, CAST(row_number() OVER (PARTITION BY vendor_num ORDER BY days_past_due DESC,
               outstanding_amount_usd DESC, invoice_num, source_file) AS INTEGER) AS rank,
           invoice_num, source_file, days_past_due, outstanding_amount_usd
    FROM ap_data WHERE is_overdue AND vendor_num IS NOT NULL
) WHERE rank <= 3
"""

FIRST_PASS_BY_VENDOR_SQL = f"""
SELECT vendor_num, CAST(count_if(is_po_based) AS BIGINT) AS po_based,
       CAST(count_if(first_pass_match) AS BIGINT) AS first_pass,
       CAST(count_if(has_po_exception) AS BIGINT) AS po_exceptions,
       {pct("count_if(first_pass_match)", "count_if(is_po_based)", 0)} AS first_pass_rate_pct
FROM ap_data GROUP BY vendor_num
"""

VENDOR_SCORECARD_SQL = f"""
SELECT vendor_num, count(*) AS invoices, CAST(sum(invoice_amount_usd) AS DECIMAL(28,2)) AS spend_usd,
       CAST(count_if(status = 'Paid') AS BIGINT) AS paid,
       {pct("count_if(late_payment_flag)", "count_if(status = 'Paid')", 1)} AS late_rate_pct,
       CAST(count_if(discount_captured_calc) AS BIGINT) AS discounts_captured,
       CAST(count_if(discount_missed_calc) AS BIGINT) AS discounts_missed,
       {pct("count_if(first_pass_match)", "count_if(is_po_based)", 0)} AS first_pass_rate_pct,
       CAST(coalesce(sum(CASE WHEN is_overdue THEN outstanding_amount_usd END), 0) AS DECIMAL(28,2))
           AS overdue_exposure_usd,
       CAST(count_if(is_exception) AS BIGINT) AS exceptions
FROM ap_data GROUP BY vendor_num
"""


def _month_ends_through(last: _dt.date, months: int):
    ends = []
    year, month = last.year, last.month
    for _ in range(months):
        first_of_next = _dt.date(year + (month == 12), month % 12 + 1, 1)
        ends.append(first_of_next - _dt.timedelta(days=1))
        year, month = (year, month - 1) if month > 1 else (year - 1, 12)
    return sorted(ends)


# The KPI row as of each of the twelve month ends through 2025-06-30: the
# reference enrichment re-stated with each snapshot date.
KPI_BY_MONTH_END_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT DATE '{d}' AS snapshot_date, {KPI_MEASURES} FROM (\n"
        + enriched_invoices_sql().replace("DATE '2025-06-30'", f"DATE '{d}'")
        + "\n)"
        for d in _month_ends_through(_dt.date(2025, 6, 30), 12)
    )
    + "\n) ORDER BY snapshot_date"
)

REPORT_BUNDLE_SQL = (
    "SELECT report, title, row_count FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{name}' AS report, '{title}' AS title, "
        f"(SELECT count(*) FROM ({sql})) AS row_count"
        for i, (name, title, sql) in enumerate(
            [
                ("late_payment_frequency", "Q1 — Which vendors have the highest late payment frequency?", LATE_PAYMENT_FREQUENCY_SQL),
                ("days_to_pay_by_expense", "Q2 — Average days to pay by expense type", DAYS_TO_PAY_BY_EXPENSE_SQL),
                ("overdue_by_cost_center", "Q3 — Overdue exposure by cost center", OVERDUE_BY_COST_CENTER_SQL),
                ("pareto_vendor_spend", "Q4 — Pareto: which vendors represent the top 80% of spend?", PARETO_VENDOR_SPEND_SQL),
                ("missed_discount_by_vendor", "Q5 — Missed discount value by vendor", MISSED_DISCOUNT_BY_VENDOR_SQL),
                ("on_time_by_payment_method", "Q6 — On-time payment rate by payment method", ON_TIME_BY_PAYMENT_METHOD_SQL),
                ("longest_blocked_invoices", "Q7 — Longest blocked invoices requiring immediate attention", LONGEST_BLOCKED_INVOICES_SQL),
                ("exception_summary", "Q8 — Exception summary by type and total exposure", EXCEPTION_SUMMARY_SQL),
            ]
        )
    )
    + "\n) ORDER BY position"
)
