"""DuckDB reference SQL for the invoice-level operators.

Each constant states what one query returns, independently of the Spark
code, so tests can compare the two. Statements reading ``ap_data`` run over
the SQL statement of the enrichment (:func:`ledgerlens.sqlref.over_enriched`).
"""

# Parse rule of a raw date text, as SQL over a column named {c}.
_DATE_OK = (
    "(regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?)?') "
    "AND substr(trim({c}), 1, 4) <> '0000' "
    "AND try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') IS NOT NULL)"
)

_KEY = "invoice_num, source_file"

PARSE_DATES_SQL = f"SELECT {_KEY}, invoice_date, posting_date, due_date, payment_date, discount_due_date FROM ap_data"
FX_CONVERSION_SQL = f"SELECT {_KEY}, fx_rate_used, invoice_amount_usd, amount_paid_usd FROM ap_data"
DAYS_TO_PAY_SQL = f"SELECT {_KEY}, days_to_pay FROM ap_data"
OUTSTANDING_BALANCE_SQL = f"SELECT {_KEY}, outstanding_amount, outstanding_amount_usd FROM ap_data"
OVERDUE_STATUS_SQL = f"SELECT {_KEY}, is_overdue, days_past_due FROM ap_data"
AGING_BUCKET_SQL = f"SELECT {_KEY}, aging_bucket FROM ap_data"
DISCOUNT_ELIGIBILITY_SQL = f"SELECT {_KEY}, is_discount_eligible FROM ap_data"
DISCOUNT_OUTCOME_SQL = (
    f"SELECT {_KEY}, discount_captured_calc, discount_missed_calc, missed_discount_flag FROM ap_data"
)
DISCOUNT_VALUE_SQL = f"SELECT {_KEY}, captured_discount_value, missed_discount_value FROM ap_data"
PO_MATCH_SQL = f"SELECT {_KEY}, is_po_based, has_po_exception, first_pass_match FROM ap_data"
LATE_PAYMENT_SQL = f"SELECT {_KEY}, late_payment_flag FROM ap_data"
STALE_WORKFLOW_SQL = f"SELECT {_KEY}, blocked_over_30_days, in_review_over_15_days FROM ap_data"
DUPLICATE_RISK_SQL = f"SELECT {_KEY}, duplicate_risk_flag FROM ap_data"
POSTING_MONTH_SQL = f"SELECT {_KEY}, posting_month_num, posting_month_name, posting_month_label FROM ap_data"
EXCEPTION_FLAG_SQL = f"SELECT {_KEY}, is_exception FROM ap_data"
ISSUE_TYPE_SQL = f"SELECT {_KEY}, issue_type FROM ap_data"
URGENCY_SQL = f"SELECT {_KEY}, urgency_level, urgency_sort FROM ap_data"
DAYS_OPEN_SQL = f"SELECT {_KEY}, days_open_as_of_snapshot FROM ap_data"
ENRICHED_ROWS_SQL = "SELECT * FROM ap_data"
RED_ALERTS_SQL = """
SELECT invoice_num, source_file, vendor_num, issue_type, outstanding_amount_usd, days_open_as_of_snapshot
FROM ap_data WHERE urgency_level = 'Red'
"""
ENRICHED_EXPORT_SQL = "SELECT * FROM ap_data ORDER BY posting_date NULLS LAST, invoice_num"

DUPLICATE_RISK_PAIRS_SQL = """
SELECT vendor_num, invoice_num AS later_invoice, source_file AS later_source_file,
       dup_earlier_invoice AS earlier_invoice, dup_earlier_source_file AS earlier_source_file,
       invoice_amount, dup_days_apart AS days_apart
FROM ap_data WHERE duplicate_risk_flag
"""

DUPLICATE_INVOICE_NUMBERS_SQL = """
SELECT invoice_num, count(*) AS row_count FROM ap_invoices
GROUP BY invoice_num HAVING count(*) > 1 ORDER BY row_count DESC, invoice_num
"""

UNRECOGNIZED_CURRENCIES_SQL = """
SELECT currency, count(*) AS row_count FROM ap_invoices
WHERE currency IS NULL OR currency NOT IN (SELECT currency_code FROM fx_rates)
GROUP BY currency
"""

EXACT_REPEAT_ROWS_SQL = """
SELECT invoice_num, source_file, count(*) AS copies FROM ap_invoices
GROUP BY invoice_num, document_type, vendor_num, vendor_name, company_code, invoice_date, posting_date,
         fiscal_year, fiscal_period, due_date, payment_date, invoice_reference, po_number, gl_account,
         cost_center, expense_type, invoice_amount, discount_terms, discount_amount, discount_due_date,
         discount_captured, amount_paid, currency, payment_method, payment_terms, payment_block, status,
         source_file, extracted_at
HAVING count(*) > 1
"""

UNKNOWN_STATUS_VALUES_SQL = """
SELECT status, count(*) AS row_count FROM ap_invoices
WHERE status IS NULL OR status NOT IN ('Paid', 'Open', 'Overdue', 'Blocked', 'In Review', 'Partially Paid', 'Voided')
GROUP BY status
"""

DATE_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS row_count FROM ap_invoices
WHERE {c} IS NOT NULL AND trim({c}) <> '' AND NOT {_DATE_OK.format(c=c)}
GROUP BY {c}"""
    for c in ["invoice_date", "posting_date", "due_date", "payment_date", "discount_due_date"]
)

DUPLICATE_REFERENCE_GROUPS_SQL = """
SELECT vendor_num, invoice_reference, invoice_amount,
       list_sort(list(DISTINCT invoice_num)) AS invoice_nums,
       count(DISTINCT invoice_num) AS invoice_count
FROM ap_invoices
WHERE vendor_num IS NOT NULL AND invoice_reference IS NOT NULL AND invoice_amount IS NOT NULL
GROUP BY vendor_num, invoice_reference, invoice_amount
HAVING count(DISTINCT invoice_num) >= 2
"""

INVOICE_CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY extracted_at DESC, source_file DESC) AS rn
    FROM ap_invoices
) WHERE rn = 1
"""

PAYMENT_UPDATE_MERGE_SQL = f"""
WITH state AS ({INVOICE_CURRENT_STATE_SQL}),
msgs AS (SELECT DISTINCT ON (update_id) * FROM payment_updates),
relevant AS (
    SELECT m.* FROM msgs m JOIN state s ON m.invoice_num = s.invoice_num
    WHERE m.event_time > s.extracted_at
),
newest AS (
    SELECT invoice_num,
        arg_max(status, {{'t': event_time, 'u': update_id}}) FILTER (WHERE status IS NOT NULL) AS new_status,
        arg_max(payment_date, {{'t': event_time, 'u': update_id}}) FILTER (WHERE payment_date IS NOT NULL) AS new_payment_date,
        arg_max(amount_paid, {{'t': event_time, 'u': update_id}}) FILTER (WHERE amount_paid IS NOT NULL) AS new_amount_paid,
        arg_max(payment_method, {{'t': event_time, 'u': update_id}}) FILTER (WHERE payment_method IS NOT NULL) AS new_payment_method,
        arg_max(payment_block, {{'t': event_time, 'u': update_id}}) FILTER (WHERE payment_block IS NOT NULL) AS new_payment_block,
        arg_max(update_id, {{'t': event_time, 'u': update_id}}) AS last_update_id
    FROM relevant GROUP BY invoice_num
)
SELECT s.invoice_num, s.document_type, s.vendor_num, s.vendor_name, s.company_code, s.invoice_date,
       s.posting_date, s.fiscal_year, s.fiscal_period, s.due_date,
       coalesce(n.new_payment_date, s.payment_date) AS payment_date,
       s.invoice_reference, s.po_number, s.gl_account, s.cost_center, s.expense_type, s.invoice_amount,
       s.discount_terms, s.discount_amount, s.discount_due_date, s.discount_captured,
       CAST(coalesce(n.new_amount_paid, s.amount_paid) AS DECIMAL(18,2)) AS amount_paid,
       s.currency, coalesce(n.new_payment_method, s.payment_method) AS payment_method, s.payment_terms,
       coalesce(n.new_payment_block, s.payment_block) AS payment_block,
       coalesce(n.new_status, s.status) AS status, s.source_file, s.extracted_at,
       CAST(n.last_update_id AS BIGINT) AS last_update_id
FROM state s LEFT JOIN newest n ON s.invoice_num = n.invoice_num
"""

PAYMENT_UPDATE_ORPHANS_SQL = """
SELECT update_id, invoice_num, event_time, received_at
FROM (SELECT DISTINCT ON (update_id) * FROM payment_updates) m
WHERE NOT EXISTS (SELECT 1 FROM ap_invoices a WHERE a.invoice_num = m.invoice_num)
"""

STATUS_CHANGE_HISTORY_SQL = """
SELECT update_id, invoice_num, event_time, status,
       lag(status) OVER w AS previous_status,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3600000000.0 AS hours_since_previous
FROM (SELECT DISTINCT ON (update_id) * FROM payment_updates)
WINDOW w AS (PARTITION BY invoice_num ORDER BY event_time, update_id)
"""

BLOCK_RESOLUTION_TIME_SQL = """
WITH msgs AS (SELECT DISTINCT ON (update_id) * FROM payment_updates),
resolutions AS (
    SELECT b.update_id,
           arg_min({'at': c.event_time, 'status': c.status}, {'t': c.event_time, 'u': c.update_id}) AS r
    FROM msgs b JOIN msgs c
      ON c.invoice_num = b.invoice_num
     AND (c.event_time > b.event_time OR (c.event_time = b.event_time AND c.update_id > b.update_id))
    WHERE b.status = 'Blocked' AND c.status IS NOT NULL AND c.status <> 'Blocked'
    GROUP BY b.update_id
)
SELECT b.update_id, b.invoice_num, b.event_time AS blocked_at, r.r.at AS resolved_at,
       r.r.status AS resolved_status,
       (epoch_us(r.r.at) - epoch_us(b.event_time)) / 3600000000.0 AS hours_blocked
FROM msgs b LEFT JOIN resolutions r ON r.update_id = b.update_id
WHERE b.status = 'Blocked'
"""

BLOCKED_REASON_AGING_SQL = """
WITH msgs AS (SELECT DISTINCT ON (update_id) * FROM payment_updates),
told AS (
    SELECT *, row_number() OVER w AS n, lead(event_time) OVER w AS next_time
    FROM msgs WHERE status IS NOT NULL
    WINDOW w AS (PARTITION BY invoice_num ORDER BY event_time, update_id)
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY invoice_num, payment_block ORDER BY n) AS run
    FROM told WHERE status = 'Blocked'
),
blocks AS (
    SELECT payment_block, min(event_time) AS began,
           CASE WHEN bool_and(next_time IS NOT NULL) THEN max(next_time) END AS ended
    FROM runs GROUP BY invoice_num, payment_block, run
),
timed AS (
    SELECT *, epoch_us(coalesce(ended, (SELECT max(event_time) FROM msgs))) - epoch_us(began) AS us FROM blocks
)
SELECT payment_block, count(*) AS blocks, count(*) FILTER (ended IS NULL) AS open_blocks,
       sum(us) / 3600000000.0 AS total_hours, sum(us) / 3600000000.0 / count(*) AS avg_hours,
       max(us) / 3600000000.0 AS longest_hours,
       sum(us) FILTER (ended IS NOT NULL) / 3600000000.0 / count(ended) AS avg_hours_ended
FROM timed GROUP BY payment_block ORDER BY avg_hours DESC, payment_block NULLS LAST
"""

UPDATE_VOLUME_BY_HOUR_SQL = """
WITH msgs AS (SELECT DISTINCT ON (update_id) * FROM payment_updates),
marked AS (
    SELECT *, max(event_time) OVER (ORDER BY epoch_us(received_at)
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM msgs
)
SELECT date_trunc('hour', event_time) AS window_start, status, count(*) AS updates
FROM marked
WHERE high_water IS NULL OR event_time >= high_water - INTERVAL 24 HOUR
GROUP BY 1, 2 ORDER BY window_start, status NULLS LAST
"""

_NORMALIZED = (
    "lower(regexp_replace(vendor_name, "
    "'^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
    "|[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g'))"
)

VENDOR_NAME_VARIANTS_SQL = f"""
SELECT {_NORMALIZED} AS normalized_name,
       coalesce(list_sort(list(DISTINCT vendor_num) FILTER (WHERE vendor_num IS NOT NULL)), []) AS vendor_nums,
       list_sort(list(DISTINCT vendor_name)) AS name_variants,
       count(*) AS row_count
FROM ap_invoices WHERE vendor_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT vendor_num) >= 2 OR count(DISTINCT vendor_name) >= 2
"""

VENDOR_NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT vendor_num, {_NORMALIZED} AS name FROM ap_invoices
    WHERE vendor_num IS NOT NULL AND vendor_name IS NOT NULL
),
links AS (SELECT DISTINCT a.vendor_num AS src, b.vendor_num AS dst FROM edges a JOIN edges b ON a.name = b.name),
nodes AS (SELECT DISTINCT vendor_num FROM ap_invoices WHERE vendor_num IS NOT NULL),
reach(src, dst) AS (
    SELECT vendor_num, vendor_num FROM nodes
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS vendor_num, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src
"""
