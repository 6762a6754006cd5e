from datetime import datetime

from ledgerlens.operators.messages import blocked_reason_aging

COLUMNS = "update_id long, invoice_num string, event_time timestamp, received_at timestamp, status string, payment_block string"


def test_blocked_reason_aging(spark):
    # Invented messages: (id, invoice, hour of the day, status, block code).
    told = [
        (1, "a", 0, "Blocked", "A"),
        (2, "a", 1, "Blocked", "A"),  # the same block goes on
        (3, "a", 2, None, "R"),  # says nothing about the status
        (4, "a", 4, "Blocked", "R"),  # ends the first block, begins another
        (5, "a", 5, "Open", None),
        (6, "a", 6, "Blocked", "A"),  # stays open until hour 10
        (7, "b", 3, "Blocked", None),
        (7, "b", 3, "Blocked", None),  # delivered twice
        (8, "c", 10, "Paid", "A"),
    ]
    at = lambda hour: datetime(2025, 3, 1, hour)
    rows = [(i, num, at(hour), at(hour), status, code) for i, num, hour, status, code in told]
    assert [tuple(r) for r in blocked_reason_aging(spark.createDataFrame(rows, COLUMNS)).collect()] == [
        (None, 1, 1, 7.0, 7.0, 7.0, None),
        ("A", 2, 1, 8.0, 4.0, 4.0, 4.0),
        ("R", 1, 0, 1.0, 1.0, 1.0, 1.0),
    ]


def test_blocked_hours_beyond_64_bits(spark):
    # Made-up messages: 40 invoices blocked for some 9,000 years each; the sum of microseconds needs more than 64 bits.
    updates = spark.range(41).selectExpr(
        "id as update_id",
        "cast(id as string) as invoice_num",
        "if(id = 40, timestamp'9999-01-01', timestamp'1000-01-01') as event_time",
        "timestamp'9999-01-01' as received_at",
        "if(id = 40, 'Paid', 'Blocked') as status",
        "'A' as payment_block",
    )
    row = blocked_reason_aging(updates).first()
    assert (row.blocks, row.open_blocks) == (40, 40)
    assert row.total_hours == 40 * row.longest_hours and row.avg_hours == row.longest_hours
