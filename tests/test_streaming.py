"""Streaming jobs reach the batch results across stops, restarts and late data."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.current_state import invoice_current_state, payment_update_merge
from ledgerlens.operators.enrich import enrich
from ledgerlens.plans.kpis import kpi_summary
from ledgerlens.sources.export_files import csv_ingest
from ledgerlens.streaming.csv_files import CsvIngestJob
from ledgerlens.streaming.invoices import InvoiceStreamJob
from ledgerlens.streaming.payments import MESSAGE_SCHEMA, PaymentMergeJob, read_message_stream
from tests.frames import diff_multisets, spark_rows
from tests.rows import frame, invoice


def _land(df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def test_late_invoice_rewrites_flags_and_withdraws_alert(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = [
        invoice(invoice_num="INV-A", vendor_num="V1", posting_date="2025-05-01", invoice_amount="100.00"),
        invoice(invoice_num="INV-C", vendor_num="V1", posting_date="2025-06-20", invoice_amount="200.00",
                due_date="2025-06-25"),
        invoice(invoice_num="INV-N", vendor_num=None, posting_date=None),
    ]
    late = [invoice(invoice_num="INV-B", vendor_num="V1", posting_date="2025-05-25", invoice_amount="200.00")]
    job = InvoiceStreamJob(spark, str(tmp_path / "state"), vendor_buckets=4)

    _land(frame(spark, first), landing, "chunk_0000")
    job.run_available(f"{landing}/*", max_files_per_trigger=1)
    assert [r["invoice_num"] for r in job.red_alerts().collect()] == ["INV-C"]

    _land(frame(spark, late), landing, "chunk_0001")
    job.run_available(f"{landing}/*", max_files_per_trigger=1)
    streamed = job.enriched_rows()
    batch = enrich(frame(spark, first + late))
    assert streamed.columns == batch.columns
    assert diff_multisets(spark_rows(streamed), spark_rows(batch)) == ([], [])
    flags = {r["invoice_num"]: r["duplicate_risk_flag"] for r in streamed.collect()}
    assert flags["INV-C"] and not flags["INV-B"]
    assert job.red_alerts().count() == 0
    assert spark_rows(job.kpi_summary()) == spark_rows(kpi_summary(batch))


def test_invoice_stream_rerun_adds_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = [invoice(vendor_num="V2", posting_date=f"2025-06-0{d}") for d in range(1, 4)]
    job = InvoiceStreamJob(spark, str(tmp_path / "state"), vendor_buckets=4)
    _land(frame(spark, rows), landing, "chunk_0000")
    job.run_available(f"{landing}/*")
    job.run_available(f"{landing}/*")
    assert job.enriched_rows().count() == 3


def test_late_invoice_leaves_written_rows_in_place(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), tmp_path / "state"
    first = [invoice(invoice_num=f"INV-{k}", vendor_num="V1", posting_date=f"2025-06-1{k}", invoice_amount=f"{k}00.00") for k in range(1, 5)]
    late = [invoice(invoice_num="INV-0", vendor_num="V1", posting_date="2025-06-10", invoice_amount="100.00")]
    job = InvoiceStreamJob(spark, str(state), vendor_buckets=4)

    def files_with_all_columns():
        files = [str(f) for f in state.rglob("*.parquet")]
        return {f for f in files if "payment_terms" in spark.read.parquet(f).columns}

    _land(frame(spark, first), landing, "chunk_0000")
    job.run_available(f"{landing}/*")
    written = files_with_all_columns()
    _land(frame(spark, late + late), landing, "chunk_0001")
    job.run_available(f"{landing}/*")
    assert written and written <= files_with_all_columns()
    assert diff_multisets(spark_rows(job.enriched_rows()), spark_rows(enrich(frame(spark, first + late + late)))) == ([], [])
    assert {r["invoice_num"] for r in job.enriched_rows().where("duplicate_risk_flag").collect()} == {"INV-0", "INV-1"}


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_payment_merge_stream_matches_batch(spark, tmp_path):
    t = dt.datetime
    invoices = frame(spark, [
        invoice(invoice_num="INV-1", extracted_at=t(2025, 6, 1)),
        invoice(invoice_num="INV-2", extracted_at=t(2025, 6, 1)),
        invoice(invoice_num="INV-2", extracted_at=t(2025, 6, 5), source_file="later.csv", status="Overdue"),
    ])
    # Made-up messages: out of order, one redelivered, one before the extract, one orphan.
    rows = [
        (1, "INV-1", t(2025, 6, 3), t(2025, 6, 3), "Paid", "2025-06-03", Decimal("100.00"), "ACH", None, "u1"),
        (2, "INV-1", t(2025, 6, 2), t(2025, 6, 9), "Blocked", None, None, None, "A", "u2"),
        (2, "INV-1", t(2025, 6, 2), t(2025, 6, 9), "Blocked", None, None, None, "A", "u2"),
        (3, "INV-2", t(2025, 6, 4), t(2025, 6, 4), "PAID", "2025-06-04", Decimal("50.00"), None, None, "u3"),
        (4, "INV-2", t(2025, 6, 6), t(2025, 6, 7), None, None, None, "Wire", None, "u4"),
        (5, "INV-9", t(2025, 6, 6), t(2025, 6, 7), "Paid", None, None, None, None, "u5"),
    ]
    landing = str(tmp_path / "landing")
    job = PaymentMergeJob(spark, str(tmp_path / "state"))
    job.prepare_base(invoices)
    _land(_messages(spark, rows[:3]), landing, "chunk_0000")
    job.run_available(read_message_stream(spark, f"{landing}/*", max_files_per_trigger=1))
    job.compact()
    _land(_messages(spark, rows[3:]), landing, "chunk_0001")
    job.run_available(read_message_stream(spark, f"{landing}/*", max_files_per_trigger=1))
    streamed = job.current_state()
    batch = payment_update_merge(invoice_current_state(invoices), _messages(spark, rows))
    assert streamed.columns == batch.columns
    assert diff_multisets(spark_rows(streamed), spark_rows(batch)) == ([], [])
    state = {r["invoice_num"]: r for r in streamed.collect()}
    assert state["INV-1"]["status"] == "Paid" and state["INV-1"]["payment_block"] == "A"
    assert state["INV-2"]["status"] == "Overdue" and state["INV-2"]["payment_method"] == "Wire"
    assert [r["update_id"] for r in job.orphan_messages().collect()] == [5]


def test_csv_stream_loads_each_file_once(spark, tmp_path):
    header = "invoice_num,invoice_date,posting_date,due_date,payment_date,invoice_amount,amount_paid,currency,status,vendor_num,po_number,discount_terms,discount_amount,discount_due_date"
    good = [("a.csv", 1, header), ("a.csv", 2, "INV-1,2025-06-01,2025-06-01,2025-07-01,,10.00,0,USD,Open,V1,,Net 30,0,")]
    bad = [("b.csv", 1, "invoice_num,status"), ("b.csv", 2, "INV-2,Open")]
    schema = "file_name string, line_no int, line string"
    landing = str(tmp_path / "landing")
    job = CsvIngestJob(spark, str(tmp_path / "state"))
    _land(spark.createDataFrame(good, schema), landing, "chunk_0000")
    job.run_available(f"{landing}/*", max_files_per_trigger=1)
    # The same file lands again, next to a rejected one.
    _land(spark.createDataFrame(good + bad, schema), landing, "chunk_0001")
    job.run_available(f"{landing}/*", max_files_per_trigger=1)
    loaded = job.loaded_rows()
    expected = csv_ingest(spark.createDataFrame(good + bad, schema))
    assert loaded.columns == expected.columns
    assert diff_multisets(spark_rows(loaded), spark_rows(expected)) == ([], [])
    assert [r["file_name"] for r in job.rejected_files().collect()] == ["b.csv"]


def test_volume_stream_applies_lateness_per_message(spark, tmp_path):
    from ledgerlens.operators.messages import update_volume_by_hour
    from ledgerlens.streaming.volumes import UpdateVolumeJob

    t = dt.datetime
    # Made-up messages. In the second batch: one message more than 24 hours older than the newest
    # event seen so far (dropped), one within the limit (counted), and a redelivery of update 1.
    first = [
        (1, "INV-1", t(2025, 6, 1, 10, 5), t(2025, 6, 1, 10, 6), "Paid", None, None, None, None, "u"),
        (2, "INV-2", t(2025, 6, 3, 12, 0), t(2025, 6, 3, 12, 1), "Blocked", None, None, None, None, "u"),
    ]
    second = [
        (3, "INV-3", t(2025, 6, 2, 11, 0), t(2025, 6, 3, 13, 0), "Open", None, None, None, None, "u"),
        (4, "INV-4", t(2025, 6, 2, 12, 30), t(2025, 6, 3, 13, 5), "Open", None, None, None, None, "u"),
        (1, "INV-1", t(2025, 6, 1, 10, 5), t(2025, 6, 1, 10, 6), "Paid", None, None, None, None, "u"),
    ]
    landing = str(tmp_path / "landing")
    job = UpdateVolumeJob(spark, str(tmp_path / "state"))
    _land(_messages(spark, first), landing, "chunk_0000")
    job.run_available(read_message_stream(spark, f"{landing}/*", max_files_per_trigger=1))
    assert [r["updates"] for r in job.emitted_windows().collect()] == [1]
    _land(_messages(spark, second), landing, "chunk_0001")
    job.run_available(read_message_stream(spark, f"{landing}/*", max_files_per_trigger=1))
    streamed = spark_rows(job.all_windows())
    batch = spark_rows(update_volume_by_hour(_messages(spark, first + second)))
    assert streamed == batch
    assert [(r[1], r[2]) for r in streamed] == [("Paid", 1), ("Open", 1), ("Blocked", 1)]
