import random
import statistics
from decimal import Decimal

from ledgerlens.operators.outliers import amount_outliers
from tests.rows import frame, invoice


def test_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {("V1", "USD"): 301, ("V1", None): 12, ("V2", "USD"): 10, ("V2", " EUR"): 9, ("V3", "USD"): 40, (None, "USD"): 20, ("V4", "USD"): 30}
    rows = []
    for (vendor, currency), count in groups.items():
        for _ in range(count):
            amount = Decimal(rng.choice([rng.randrange(1, 200), rng.randrange(9_900, 10_100), 10_000, rng.randrange(1, 10**9)])) / 100
            amount = Decimal("75.00") if vendor == "V4" else amount
            rows.append(invoice(vendor_num=vendor, currency=currency, invoice_amount=amount))
    rows += [invoice(vendor_num="V4", invoice_amount=a) for a in ("750.00", "7.50", "7.51", "749.99", "0.00", "-750.00", None)]
    want = {}
    for r in rows:
        own = [x["invoice_amount"] for x in rows if (x["vendor_num"], x["currency"]) == (r["vendor_num"], r["currency"]) and (x["invoice_amount"] or 0) > 0]
        amount = r["invoice_amount"]
        if r["vendor_num"] and (amount or 0) > 0 and len(own) >= 10:
            median = statistics.median(own)
            if amount >= 10 * median or amount * 10 <= median:
                want[r["invoice_num"]] = (r["vendor_num"], r["currency"], amount, median, float(amount) / float(median))
    got = {r[0]: tuple(r[1:]) for r in amount_outliers(frame(spark, rows)).collect()}
    assert got == want and len(want) > 30
    assert amount_outliers(frame(spark, [])).count() == 0
