"""Shuffles of whole invoice rows are cut by the number of rows."""

import pytest

from ledgerlens.operators.current_state import invoice_current_state
from ledgerlens.operators.duplicates import add_duplicate_risk
from ledgerlens.operators.enrich import prepare_invoices
from ledgerlens.plans.jobs import write_current_state
from ledgerlens.sources import sizing
from tests.rows import frame, invoice


@pytest.fixture
def invoices(spark, monkeypatch):
    """100 rows, of which a task is to sort 10."""
    monkeypatch.setattr(sizing, "PARTITION_ROWS", 10)
    return frame(spark, [invoice() for _ in range(100)])


def test_partitions_follow_the_rows(spark):
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sizing.shuffle_partitions(spark, 1000) == configured
    assert sizing.shuffle_partitions(spark, 100 * sizing.PARTITION_ROWS + 1) == 101


def test_current_state_sorts_small_partitions(invoices):
    state = invoice_current_state(invoices)
    assert state.rdd.getNumPartitions() == 10 and state.count() == 100


def test_duplicate_risk_sorts_small_partitions(invoices):
    flagged = add_duplicate_risk(prepare_invoices(invoices))
    assert flagged.rdd.getNumPartitions() == 10 and flagged.count() == 100


def test_current_state_is_written_in_small_buckets(spark, invoices, tmp_path):
    state = write_current_state(spark, invoices, str(tmp_path))
    assert state.groupBy("invoice_num").count().rdd.getNumPartitions() == 10 and state.count() == 100
