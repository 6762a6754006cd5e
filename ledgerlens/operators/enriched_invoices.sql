-- Enriched invoices as of 2025-06-30 in DuckDB SQL: an independent statement
-- of the enrichment rules, used to test the Spark operators.
WITH parsed AS (
    SELECT
        invoice_num, document_type, vendor_num, vendor_name, company_code,
        CASE WHEN regexp_full_match(trim(invoice_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                  AND substr(trim(invoice_date), 1, 4) <> '0000'
             THEN CAST(try_strptime(substr(trim(invoice_date), 1, 10), '%Y-%m-%d') AS DATE) END AS invoice_date,
        CASE WHEN regexp_full_match(trim(posting_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                  AND substr(trim(posting_date), 1, 4) <> '0000'
             THEN CAST(try_strptime(substr(trim(posting_date), 1, 10), '%Y-%m-%d') AS DATE) END AS posting_date,
        fiscal_year, fiscal_period,
        CASE WHEN regexp_full_match(trim(due_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                  AND substr(trim(due_date), 1, 4) <> '0000'
             THEN CAST(try_strptime(substr(trim(due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS due_date,
        CASE WHEN regexp_full_match(trim(payment_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                  AND substr(trim(payment_date), 1, 4) <> '0000'
             THEN CAST(try_strptime(substr(trim(payment_date), 1, 10), '%Y-%m-%d') AS DATE) END AS payment_date,
        invoice_reference, po_number, gl_account, cost_center, expense_type,
        invoice_amount, discount_terms, discount_amount,
        CASE WHEN regexp_full_match(trim(discount_due_date), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                  AND substr(trim(discount_due_date), 1, 4) <> '0000'
             THEN CAST(try_strptime(substr(trim(discount_due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS discount_due_date,
        discount_captured, amount_paid, currency, payment_method, payment_terms,
        payment_block, status, source_file, extracted_at
    FROM ap_invoices
),
fx AS (
    SELECT *,
        CAST(CASE currency WHEN 'USD' THEN 1.000000 WHEN 'EUR' THEN 1.072100
                           WHEN 'MXN' THEN 0.057200 ELSE 1.000000 END AS DECIMAL(12,6)) AS fx_rate_used
    FROM parsed
),
usd AS (
    SELECT *,
        CAST(round(invoice_amount * fx_rate_used, 2) AS DECIMAL(18,2)) AS invoice_amount_usd,
        CAST(round(amount_paid * fx_rate_used, 2) AS DECIMAL(18,2)) AS amount_paid_usd
    FROM fx
),
balance AS (
    SELECT *,
        CAST(CASE WHEN status IN ('Open', 'Overdue', 'Blocked', 'In Review', 'Voided', 'Partially Paid')
                  THEN NULL ELSE payment_date - posting_date END AS INTEGER) AS days_to_pay,
        CAST(CASE WHEN invoice_amount - amount_paid < 0 THEN 0
                  ELSE invoice_amount - amount_paid END AS DECIMAL(18,2)) AS outstanding_amount,
        CAST(CASE WHEN invoice_amount_usd - amount_paid_usd < 0 THEN 0
                  ELSE invoice_amount_usd - amount_paid_usd END AS DECIMAL(18,2)) AS outstanding_amount_usd
    FROM usd
),
overdue AS (
    SELECT *,
        coalesce(outstanding_amount > 0 AND due_date < DATE '2025-06-30'
                 AND status IS DISTINCT FROM 'Voided', false) AS is_overdue
    FROM balance
),
flags AS (
    SELECT *,
        CAST(CASE WHEN is_overdue THEN DATE '2025-06-30' - due_date END AS INTEGER) AS days_past_due,
        coalesce(contains(discount_terms, '2/10') AND discount_amount > 0
                 AND discount_due_date IS NOT NULL, false) AS is_discount_eligible,
        coalesce(regexp_matches(po_number,
                 '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
            AND NOT coalesce(po_number IN ('NA', 'N/A', 'n/a', 'null'), false) AS is_po_based,
        coalesce(status = 'Paid' AND payment_date IS NOT NULL AND due_date IS NOT NULL
                 AND payment_date > due_date, false) AS late_payment_flag,
        coalesce(status = 'Blocked' AND DATE '2025-06-30' - posting_date > 30, false) AS blocked_over_30_days,
        coalesce(status = 'In Review' AND DATE '2025-06-30' - posting_date > 15, false) AS in_review_over_15_days,
        CAST(month(posting_date) AS INTEGER) AS posting_month_num,
        strftime(posting_date, '%b') AS posting_month_name,
        strftime(posting_date, '%b %Y') AS posting_month_label,
        CAST(CASE WHEN coalesce(outstanding_amount > 0 AND status IS DISTINCT FROM 'Voided', false)
                  THEN DATE '2025-06-30' - posting_date END AS INTEGER) AS days_open_as_of_snapshot
    FROM overdue
),
discounts AS (
    SELECT *,
        CASE WHEN NOT is_overdue THEN 'Current'
             WHEN days_past_due <= 30 THEN '0-30 Days'
             WHEN days_past_due <= 60 THEN '31-60 Days'
             WHEN days_past_due <= 90 THEN '61-90 Days'
             ELSE '90+ Days' END AS aging_bucket,
        coalesce(is_discount_eligible AND status = 'Paid' AND payment_date <= discount_due_date, false)
            AS discount_captured_calc,
        coalesce(is_discount_eligible AND ((status = 'Paid' AND payment_date > discount_due_date)
                 OR (outstanding_amount > 0 AND discount_due_date < DATE '2025-06-30')), false)
            AS discount_missed_calc,
        is_po_based AND coalesce(status IN ('Blocked', 'In Review'), false) AS has_po_exception
    FROM flags
),
rowlevel AS (
    SELECT *,
        CASE WHEN discount_captured_calc THEN CAST(round(discount_amount * fx_rate_used, 2) AS DECIMAL(18,2))
             ELSE CAST(0 AS DECIMAL(18,2)) END AS captured_discount_value,
        CASE WHEN discount_missed_calc THEN CAST(round(discount_amount * fx_rate_used, 2) AS DECIMAL(18,2))
             ELSE CAST(0 AS DECIMAL(18,2)) END AS missed_discount_value,
        is_po_based AND NOT has_po_exception AS first_pass_match,
        discount_missed_calc AS missed_discount_flag
    FROM discounts
),
ordered AS (
    SELECT *,
        lag(invoice_amount) OVER w AS prev_amount,
        lag(posting_date) OVER w AS prev_posting_date,
        lag(invoice_num) OVER w AS prev_invoice_num,
        lag(source_file) OVER w AS prev_source_file
    FROM rowlevel
    WHERE vendor_num IS NOT NULL AND posting_date IS NOT NULL
    WINDOW w AS (PARTITION BY vendor_num
                 ORDER BY posting_date, invoice_num, invoice_amount NULLS FIRST, extracted_at, source_file)
),
risk AS (
    SELECT * EXCLUDE (prev_amount, prev_posting_date, prev_invoice_num, prev_source_file),
        coalesce(prev_amount = invoice_amount
                 AND posting_date - prev_posting_date BETWEEN 0 AND 30, false) AS duplicate_risk_flag,
        prev_invoice_num AS dup_earlier_invoice,
        prev_source_file AS dup_earlier_source_file,
        CAST(posting_date - prev_posting_date AS INTEGER) AS dup_days_apart
    FROM ordered
    UNION ALL BY NAME
    SELECT *, false AS duplicate_risk_flag, CAST(NULL AS VARCHAR) AS dup_earlier_invoice,
        CAST(NULL AS VARCHAR) AS dup_earlier_source_file, CAST(NULL AS INTEGER) AS dup_days_apart
    FROM rowlevel
    WHERE vendor_num IS NULL OR posting_date IS NULL
),
labelled AS (
    SELECT *,
        coalesce(status IN ('Blocked', 'In Review', 'Partially Paid', 'Voided'), false)
            OR is_overdue OR late_payment_flag OR duplicate_risk_flag OR missed_discount_flag
            OR blocked_over_30_days OR in_review_over_15_days AS is_exception,
        CASE WHEN blocked_over_30_days THEN 'Blocked Over 30 Days'
             WHEN in_review_over_15_days THEN 'In Review Over 15 Days'
             WHEN missed_discount_flag THEN 'Missed Discount'
             WHEN duplicate_risk_flag THEN 'Duplicate Risk'
             WHEN late_payment_flag THEN 'Late Payment'
             WHEN is_overdue THEN 'Overdue Invoice'
             WHEN status = 'Voided' THEN 'Voided Invoice'
             WHEN status = 'Partially Paid' THEN 'Partial Payment Outstanding'
             WHEN status = 'In Review' THEN 'Invoice In Review'
             WHEN status = 'Blocked' THEN 'Blocked Invoice' END AS issue_type
    FROM risk
),
urgent AS (
    SELECT *,
        CASE WHEN issue_type IN ('Blocked Over 30 Days', 'Overdue Invoice', 'Blocked Invoice') THEN 'Red'
             WHEN issue_type IN ('In Review Over 15 Days', 'Missed Discount', 'Partial Payment Outstanding',
                                 'Invoice In Review') THEN 'Amber'
             WHEN issue_type IN ('Duplicate Risk', 'Late Payment', 'Voided Invoice') THEN 'Yellow' END
            AS urgency_level
    FROM labelled
)
SELECT
    invoice_num, document_type, vendor_num, vendor_name, company_code, invoice_date, posting_date,
    fiscal_year, fiscal_period, due_date, payment_date, invoice_reference, po_number, gl_account,
    cost_center, expense_type, invoice_amount, discount_terms, discount_amount, discount_due_date,
    discount_captured, amount_paid, currency, payment_method, payment_terms, payment_block, status,
    source_file, extracted_at,
    fx_rate_used, invoice_amount_usd, amount_paid_usd, days_to_pay, outstanding_amount,
    outstanding_amount_usd, is_overdue, days_past_due, aging_bucket, is_discount_eligible,
    discount_captured_calc, discount_missed_calc, captured_discount_value, missed_discount_value,
    is_po_based, has_po_exception, first_pass_match, late_payment_flag, blocked_over_30_days,
    in_review_over_15_days, missed_discount_flag, duplicate_risk_flag, posting_month_num,
    posting_month_name, posting_month_label, is_exception, issue_type, urgency_level,
    CAST(CASE urgency_level WHEN 'Red' THEN 1 WHEN 'Amber' THEN 2 WHEN 'Yellow' THEN 3 ELSE 9 END AS INTEGER)
        AS urgency_sort,
    days_open_as_of_snapshot,
    dup_earlier_invoice, dup_earlier_source_file, dup_days_apart
FROM urgent
