"""State history, re-extracts and roll-forward against plain Python over random small histories."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from ledgerlens.operators.current_state import MESSAGE_FIELDS, invoice_current_state, payment_update_merge
from ledgerlens.operators.state_history import invoice_state_history, states_as_of, unexplained_reextracts
from ledgerlens.plans.jobs import run_state_history
from ledgerlens.plans.rollforward import payables_rollforward
from ledgerlens.schema import RAW_COLUMNS
from tests.frames import spark_rows
from tests.rows import frame, invoice

MESSAGES = "update_id long, invoice_num string, event_time timestamp, received_at timestamp, status string, payment_date string, amount_paid decimal(18,2), payment_method string, payment_block string"
START = dt.datetime(2025, 1, 30)


def moment(rng):
    """Few different moments, so that extracts and messages often coincide."""
    return START + dt.timedelta(days=rng.randrange(12) * 7)


@pytest.fixture(scope="module")
def made():
    """Extract rows and messages made up for the tests: ties, repeats, nulls, unknown invoices."""
    rng = random.Random(5)
    amount = lambda: rng.choice([None, Decimal("0.00"), Decimal("40.00"), Decimal("100.00")])
    rows, messages = [], []
    for n in range(60):
        for k in range(rng.randrange(1, 4)):
            rows.append(
                invoice(
                    invoice_num=f"I{n}", source_file=f"f{k}", extracted_at=moment(rng), status=rng.choice(["Open", "Paid", None, "Voided"]), amount_paid=amount(),
                    company_code=rng.choice(["1000", "4000"]), currency=rng.choice(["USD", "EUR"]), vendor_num="V", vendor_name="v", invoice_reference="r", invoice_amount=rng.choice([None, "100.00", "250.00"]),
                )
            )
    rows += rng.sample(rows, 15)
    for k in range(260):
        some = [rng.choice([None, "Open", "Paid"]), rng.choice([None, None, "2025-03-01"]), amount(), rng.choice([None, "ACH"]), rng.choice([None, "A"])]
        messages.append((k, f"I{rng.randrange(64)}", moment(rng), START, *some))
    messages += rng.sample(messages, 30)
    rng.shuffle(rows)
    rng.shuffle(messages)
    return rows, messages


def state_at(rows, messages, at):
    """The merged state of one invoice from what is known at a moment."""
    known = [r for r in rows if r["extracted_at"] <= at]
    if not known:
        return None
    state = dict(max(known, key=lambda r: (r["extracted_at"], r["source_file"])))
    for m in sorted((m for m in messages if state["extracted_at"] < m[2] <= at), key=lambda m: (m[2], m[0])):
        state.update({f: v for f, v in zip(MESSAGE_FIELDS, m[4:]) if v is not None})
    return tuple(state[c] for c in RAW_COLUMNS)


def by_invoice(made):
    rows, messages = made
    for number in sorted({r["invoice_num"] for r in rows}):
        yield number, [r for r in rows if r["invoice_num"] == number], [m for m in messages if m[1] == number]


def frames(spark, made):
    return frame(spark, made[0]), spark.createDataFrame(made[1], MESSAGES)


def test_history_matches_brute_force(spark, made, tmp_path):
    want = []
    for _, rows, messages in by_invoice(made):
        times = sorted({r["extracted_at"] for r in rows} | {m[2] for m in messages})
        states = [(t, state_at(rows, messages, t)) for t in times]
        changes = [(t, s) for k, (t, s) in enumerate(states) if s is not None and (k == 0 or states[k - 1][1] != s)]
        want += [(*s, t, end) for (t, s), end in zip(changes, [t for t, _ in changes[1:]] + [None])]
    invoices, updates = frames(spark, made)
    history = run_state_history(spark, invoices, updates, str(tmp_path))
    assert history.columns == [*RAW_COLUMNS, "valid_from", "valid_to"]
    assert sorted(map(tuple, history.collect()), key=str) == sorted(want, key=str)
    merged = payment_update_merge(invoice_current_state(invoices), updates).select(*RAW_COLUMNS)
    assert sorted(spark_rows(history.where("valid_to is null").select(*RAW_COLUMNS)), key=str) == sorted(spark_rows(merged), key=str)
    at = START + dt.timedelta(days=30)
    want = [s for _, rows, messages in by_invoice(made) if (s := state_at(rows, messages, at))]
    assert sorted(map(tuple, states_as_of(history, at).collect()), key=str) == sorted(want, key=str)


def test_reextracts_match_brute_force(spark, made):
    status, paid = RAW_COLUMNS.index("status"), RAW_COLUMNS.index("amount_paid")
    want = set()
    for number, rows, messages in by_invoice(made):
        for r in rows:
            expected = state_at([x for x in rows if x["extracted_at"] < r["extracted_at"]], messages, r["extracted_at"])
            if expected and (expected[status], expected[paid]) != (r["status"], r["amount_paid"]):
                want.add((number, r["source_file"], r["extracted_at"], expected[status], r["status"], expected[paid], r["amount_paid"]))
    got = [tuple(r) for r in unexplained_reextracts(*frames(spark, made)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_rollforward_matches_brute_force(spark, made):
    months = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31), dt.date(2025, 4, 30), dt.date(2025, 5, 31)]
    rates = {"USD": Decimal(1), "EUR": Decimal("1.0721")}
    place = {c: k for k, c in enumerate(RAW_COLUMNS)}
    cents = lambda x: x.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")

    def amounts(state):
        if state is None:
            return [Decimal(0)] * 3
        usd = [None if state[place[c]] is None else cents(state[place[c]] * rates[state[place["currency"]]]) for c in ("invoice_amount", "amount_paid")]
        balance = Decimal(0) if None in usd or state[place["status"]] == "Voided" else max(usd[0] - usd[1], Decimal(0))
        return [balance, usd[0] or Decimal(0), usd[1] or Decimal(0)]

    want = {(c, m): [Decimal(0)] * 5 for c in ("1000", "4000") for m in months}
    for _, rows, messages in by_invoice(made):
        company = state_at(rows, messages, dt.datetime.max)[place["company_code"]]
        for before, month in itertools.pairwise([dt.date(2024, 12, 31), *months]):
            just_before = lambda day: dt.datetime.combine(day, dt.time.max)
            first, last = (state_at(rows, messages, just_before(d)) for d in (before, month))
            (a, _, paid_a), (b, total, paid_b) = amounts(first), amounts(last)
            new = total if first is None else Decimal(0)
            moves = [a, new, paid_b - paid_a, b - a - new + paid_b - paid_a, b]
            want[company, month] = [x + y for x, y in zip(want[company, month], moves)]
    rows = payables_rollforward(invoice_state_history(*frames(spark, made)), months).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in rows} == want and len(rows) == len(want)
    by_company = {(r.company_code, r.month_end): r for r in rows}
    assert all(by_company[c, b].opening_usd == by_company[c, a].closing_usd for c in ("1000", "4000") for a, b in itertools.pairwise(months))
