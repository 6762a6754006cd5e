"""Connected components and the views built on them."""

from ledgerlens.operators.components import connected_components
from ledgerlens.operators.duplicates import exact_repeat_rows
from ledgerlens.operators.vendors import vendor_name_clusters


def test_long_chain_is_one_component(spark):
    # The smallest number stands at one end, the second smallest at the other.
    order = [0, *range(2, 300), 1]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 500), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {n: 0 for n in range(300)} | {500: 500}


def test_vendor_chain_is_one_cluster(spark):
    order = [0, *range(2, 60), 1]
    rows = [(f"V{v:03}", f"name {i + k}") for i, v in enumerate(order) for k in (0, 1)] + [("V900", None), (None, "name 1")]
    got = vendor_name_clusters(spark.createDataFrame(rows, "vendor_num string, vendor_name string")).collect()
    assert {(r.vendor_num, r.cluster_id, r.cluster_size) for r in got} == {(f"V{v:03}", "V000", 60) for v in order} | {("V900", "V900", 1)}


def test_rows_equal_in_key_only_are_no_repeats(spark):
    rows = [("1", "f", 5), ("1", "f", 6), ("2", "f", None), ("2", "f", None), ("3", "f", 1)]
    df = spark.createDataFrame(rows, "invoice_num string, source_file string, amount int")
    assert [tuple(r) for r in exact_repeat_rows(df).collect()] == [("2", "f", 2)]
