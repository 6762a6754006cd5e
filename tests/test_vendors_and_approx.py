"""Vendor clusters against a brute-force union-find; approximate summaries
against exact answers within their stated bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.operators.enrich import enrich_row_level
from ledgerlens.operators.vendors import vendor_name_clusters, vendor_name_variants
from ledgerlens.plans import approximate
from ledgerlens.sources import tables
from tests.conftest import data_dir
from tests.rows import frame, invoice


def _brute_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for num, name in pairs:
        if num is None:
            continue
        find(num)
        if name is not None:
            by_name[name.strip().lower()].append(num)
    for nums in by_name.values():
        for other in nums[1:]:
            a, b = find(nums[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for num in parent:
        groups[find(num)].append(num)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_follow_chains(spark):
    # Made-up vendors: V3 links V1 and V5 through two different names.
    pairs = [("V5", "Beta"), ("V3", "beta "), ("V3", "Alpha"), ("V1", " ALPHA"), ("V9", "Gamma"),
             ("V8", None), (None, "Alpha"), ("V7", "Delta"), ("V6", "delta"), ("V2", "Epsilon")]
    rows = [invoice(vendor_num=n, vendor_name=m) for n, m in pairs]
    out = {r["vendor_num"]: (r["cluster_id"], r["cluster_size"]) for r in vendor_name_clusters(frame(spark, rows)).collect()}
    assert out == _brute_clusters(pairs)
    assert out["V5"] == ("V1", 3)


def test_clusters_match_brute_force_on_tables(spark):
    df = tables.invoices(spark, data_dir("sf0.001"))
    pairs = [(r[0], r[1]) for r in df.select("vendor_num", "vendor_name").distinct().collect()]
    out = {r["vendor_num"]: (r["cluster_id"], r["cluster_size"]) for r in vendor_name_clusters(df).collect()}
    assert out == _brute_clusters(pairs)


def test_name_variants_ignore_case_and_edge_blanks(spark):
    rows = [invoice(vendor_num="V1", vendor_name="Acme"), invoice(vendor_num="V1", vendor_name="ACME "),
            invoice(vendor_num="V2", vendor_name="Solo"), invoice(vendor_num="V3", vendor_name="Shared"),
            invoice(vendor_num="V4", vendor_name="Shared")]
    out = {r["normalized_name"]: r for r in vendor_name_variants(frame(spark, rows)).collect()}
    assert set(out) == {"acme", "shared"}
    assert out["acme"]["name_variants"] == ["ACME ", "Acme"] and out["acme"]["vendor_nums"] == ["V1"]
    assert out["shared"]["vendor_nums"] == ["V3", "V4"] and out["shared"]["row_count"] == 2


def _enriched(spark):
    return enrich_row_level(tables.invoices(spark, data_dir("sf0.01")))


def test_quantiles_within_rank_tolerance(spark):
    enriched = _enriched(spark)
    values = defaultdict(list)
    for r in enriched.where((F.col("status") == "Paid") & F.col("days_to_pay").isNotNull()).select(
            "expense_type", "days_to_pay").collect():
        values[r[0]].append(r[1])
    for r in approximate.approx_days_to_pay_quantiles(enriched).collect():
        data = sorted(values[r["expense_type"]])
        n = len(data)
        assert r["paid_invoices"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            lo = max(1, math.ceil(q * n - 0.01 * n))
            hi = min(n, math.floor(q * n + 0.01 * n) + 1)
            assert got in data[lo - 1:hi], (r["expense_type"], q)


def test_distinct_vendors_within_five_percent(spark):
    enriched = _enriched(spark).where(F.col("posting_date").isNotNull() & F.col("vendor_num").isNotNull())
    exact = {r[0]: r[1] for r in enriched.groupBy(F.trunc("posting_date", "month")).agg(
        F.countDistinct("vendor_num")).collect()}
    for r in approximate.approx_distinct_vendors_by_month(enriched).collect():
        assert abs(r["vendors_approx"] - exact[r["posting_month"]]) <= 0.05 * exact[r["posting_month"]]


def test_heavy_hitters_bounds(spark):
    enriched = _enriched(spark)
    grand = float(enriched.agg(F.sum("invoice_amount_usd")).first()[0])
    totals = {r[0]: float(r[1] or 0) for r in enriched.groupBy("vendor_num").agg(F.sum("invoice_amount_usd")).collect()
              if r[0] is not None}
    reported = {r["vendor_num"]: r for r in approximate.approx_top_vendors_by_spend(enriched).collect()}
    for vendor, total in totals.items():
        if total >= 0.01 * grand:
            assert vendor in reported
        if total < 0.005 * grand:
            assert vendor not in reported
    for vendor, r in reported.items():
        assert abs(r["spend_usd_approx"] - totals[vendor]) <= 0.001 * grand


def _brute_drift(rows):
    from collections import Counter

    by_vendor = defaultdict(Counter)
    for r in rows:
        if r["vendor_num"] is not None and r["payment_terms"] is not None:
            by_vendor[r["vendor_num"]][r["payment_terms"]] += 1
    usual = {v: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for v, c in by_vendor.items()}
    return sorted(
        (r["invoice_num"], r["source_file"], r["payment_terms"], usual[r["vendor_num"]])
        for r in rows
        if r["vendor_num"] is not None and r["payment_terms"] is not None
        and r["payment_terms"] != usual[r["vendor_num"]]
    )


def test_payment_terms_drift_small(spark):
    from ledgerlens.operators.vendors import vendor_payment_terms_drift

    # Made-up vendors: V1 usually Net 30; V2 has a tie broken alphabetically; V3 has missing terms.
    rows = [invoice(vendor_num="V1", payment_terms=t) for t in ["Net 30", "Net 30", "Net 30", "Net 45"]]
    rows += [invoice(vendor_num="V2", payment_terms=t) for t in ["Net 60", "Net 15"]]
    rows += [invoice(vendor_num="V3", payment_terms=None), invoice(vendor_num=None, payment_terms="Net 10")]
    out = vendor_payment_terms_drift(frame(spark, rows)).collect()
    got = sorted((r["invoice_num"], r["source_file"], r["payment_terms"], r["usual_terms"]) for r in out)
    assert got == _brute_drift(rows)
    assert {r["vendor_num"]: r["usual_share_pct"] for r in out} == {"V1": 75.0, "V2": 50.0}


def test_payment_terms_drift_on_tables(spark):
    from ledgerlens.operators.vendors import vendor_payment_terms_drift

    df = tables.invoices(spark, data_dir("sf0.001"))
    rows = [r.asDict() for r in df.select("invoice_num", "source_file", "vendor_num", "payment_terms").collect()]
    out = vendor_payment_terms_drift(df).collect()
    got = sorted((r["invoice_num"], r["source_file"], r["payment_terms"], r["usual_terms"]) for r in out)
    assert got == _brute_drift(rows)
