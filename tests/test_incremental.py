"""Batches and streams are applied exactly once, even when replayed or after a crash at any commit."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import write_tables
from tests.support import SimulatedCrash, to_multiset, crash_at_commit, table
from tierwright.feeds import CUSTOMERS, PRODUCTS, SALES
from tierwright.incremental.deliveries import delivery, initial
from tierwright.incremental.fact import StableFact
from tierwright.incremental.jobs import product_change_feed
from tierwright.incremental.keys import SurrogateKeyTable
from tierwright.incremental.newest import LatestVersionTable
from tierwright.incremental.orphans import OrphanSalesQuarantine
from tierwright.incremental.sales import SalesLines, SalesTotals
from tierwright.plans import silver
from tierwright.plans.bronze import QUARANTINE
from tierwright.sources.tables import ARCHIVE_TABLE
from tierwright.streaming import inputs, sinks

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)


def customers(spark, *versions):
    rows = [(*fields, None, None, None, date(year, 1, 1)) for *fields, year in versions]
    return table(spark, rows, CUSTOMERS.schema)


def sales(spark, *lines):
    rows = [
        (order, "X", customer, day, None, None, 5, 1, 5)
        for order, customer, day in lines
    ]
    return table(spark, rows, SALES.schema)


def assert_atomic_and_idempotent(operation, read):
    """Assert that a failed commit changes nothing and that two retries apply the operation once."""
    before = to_multiset(read())
    with crash_at_commit(""), pytest.raises(SimulatedCrash):
        operation()
    assert to_multiset(read()) == before
    operation()
    after = to_multiset(read())
    operation()
    assert to_multiset(read()) == after


def test_upsert_updates_customer_only_for_newer_version(spark, folder):
    latest = LatestVersionTable(spark, folder, silver.CUSTOMER)
    existing = [
        (1, "A", "same", 2020),
        (2, "B", "current", 2020),
        (3, "C", "outdated", 2020),
    ]
    latest.merge(initial(customers(spark, *existing)))
    incoming = [
        existing[0],
        (2, "B", "stale", 2019),
        (3, "C ", "new", 2021),
        (4, "D", "", 1990),
    ]
    raw_df = customers(spark, *incoming)
    assert_atomic_and_idempotent(
        lambda: latest.merge(delivery(OCTOBER, raw_df)), latest.read
    )
    latest.merge(delivery(NOVEMBER, raw_df))
    assert sorted(
        latest.read().select("cst_key", "cst_firstname", "changed_on").collect()
    ) == [
        ("A", "same", None),
        ("B", "current", None),
        ("C", "new", OCTOBER),
        ("D", "", OCTOBER),
    ]


def test_late_sales_restate_monthly_totals_and_duplicates_are_ignored(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("tierwright.sources.journal.PARTS_PER_TIER", 2)
    lines = SalesLines(spark, f"{folder}/lines")
    totals = SalesTotals(spark, f"{folder}/totals", F.trunc("sls_order_dt", "month"))
    existing = [("O1", 1, 20200105), ("O2", 1, None), ("O3", 1, 20210105)]
    late_df = sales(
        spark, *existing, (" O1 ", 1, 20200105), ("O4", 1, 20200131), ("O5", 1, 0)
    )
    for batch in (
        initial(sales(spark, *existing)),
        delivery(OCTOBER, late_df),
        delivery(NOVEMBER, late_df),
    ):
        assert_atomic_and_idempotent(lambda: lines.merge(batch), lines.read)
        assert_atomic_and_idempotent(
            lambda: totals.add(batch, lines.added_by(batch)), totals.changes
        )

    assert [part.tier for part in lines.journal.parts(lines.TABLE)] == [1, 0]
    assert to_multiset(lines.read().select("added_on")) == {(None,): 3, (OCTOBER,): 2}
    restated_df = totals.changes().dropna(subset="delivered_on")
    assert to_multiset(
        restated_df.select("delivered_on", "period", "added_lines", "total_sales")
    ) == Counter([(OCTOBER, date(2020, 1, 1), 1, 10), (OCTOBER, None, 1, 10)])


def test_customer_surrogate_keys_are_stable(spark, folder):
    keys = SurrogateKeyTable(spark, folder, silver.CUSTOMER)
    keys.assign(initial(customers(spark, (9, "A", "", 2020), (None, "B", "", 2020))))
    raw_df = customers(
        spark, (1, "A", "", 2021), (5, "C", "", 2021), (2, "D", "", 2021)
    )
    assert_atomic_and_idempotent(
        lambda: keys.assign(delivery(OCTOBER, raw_df)), keys.read
    )
    keys.assign(delivery(NOVEMBER, raw_df))
    expected = [("A", 2, None), ("B", 1, None), ("C", 4, OCTOBER), ("D", 3, OCTOBER)]
    assert sorted(keys.read().collect()) == expected


def test_fact_keys_are_stable_and_orphan_sales_post_once_matched(spark, folder):
    def get_posted_rows():
        return sorted((*row[:3], row.posted_on) for row in fact.read().collect())

    fact = StableFact(spark, folder)
    products_df = table(spark, [(1, "AA-BB-X", *[None] * 5)], PRODUCTS.schema)
    initial_sales_df = sales(spark, ("O1", 9, 0), ("O2", 2, 0))
    fact.apply(
        *map(
            initial,
            (initial_sales_df, customers(spark, (9, "A", "", 2020)), products_df),
        )
    )
    assert get_posted_rows() == [("O1", 1, 1, None)]

    renumbered_df = customers(spark, (3, "A", "", 2021), (2, "B", "", 2021))
    raw_dfs = (
        initial_sales_df.union(sales(spark, ("O3", 3, 0))),
        renumbered_df,
        products_df,
    )
    with crash_at_commit("/fact/"), pytest.raises(SimulatedCrash):
        fact.apply(*(delivery(OCTOBER, df) for df in raw_dfs))
    assert get_posted_rows() == [("O1", 1, 1, None)]
    for _ in range(2):
        fact.apply(*(delivery(OCTOBER, df) for df in raw_dfs))
    assert get_posted_rows() == [
        ("O1", 1, 1, None),
        ("O2", 2, 1, OCTOBER),
        ("O3", 1, 1, OCTOBER),
    ]


def test_existing_short_key_in_new_category_inserts_new_product(spark, tmp_path):
    archive_row = (1, "products", OCTOBER, "a.csv", 2, "2,CC-DD-X1,,,,,")
    tables = {
        PRODUCTS.table: [(1, "AA-BB-X1", *[None] * 5)],
        ARCHIVE_TABLE: [archive_row],
    }
    changes_df = product_change_feed(spark, write_tables(tmp_path, tables))
    assert changes_df.select("change_type", "cat_id").collect() == [("insert", "CC_DD")]


def test_released_sales_are_not_quarantined_again(spark, folder):
    def make_customer_ids(*ids):
        return table(spark, [(customer_id,) for customer_id in ids], "cst_id long")

    products_df = table(spark, [("X",), ("X",)], "prd_key string")
    quarantine = OrphanSalesQuarantine(spark, folder)
    cleaned_df = silver.sales(sales(spark, ("O1", 1, 0), ("O2", 2, 0), ("O3", 3, 0)))
    quarantine.park("start", cleaned_df, make_customer_ids(1), products_df)
    assert_atomic_and_idempotent(
        lambda: quarantine.retry(OCTOBER, make_customer_ids(1, 2, 2), products_df),
        quarantine.waiting,
    )
    quarantine.retry(NOVEMBER, make_customer_ids(None), products_df)
    assert quarantine.released().select("sls_ord_num", "released_on").collect() == [
        ("O2", OCTOBER)
    ]
    assert quarantine.waiting().select("sls_ord_num").collect() == [("O3",)]


@pytest.mark.parametrize("dies_at", ["lines", "daily"])
def test_stream_is_exactly_once_after_mid_batch_crash(spark, tmp_path, dies_at):
    landing_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")

    def run_stream():
        sink = sinks.DailySalesSink(spark, store_dir)
        sink.catch_up(inputs.read_row_stream(spark, landing_dir, SALES))
        return to_multiset(sink.read())

    sales(spark, ("O1", 1, 20240105), ("O2", 1, 0)).write.parquet(
        f"{landing_dir}/first"
    )
    run_stream()
    sales(spark, ("O1 ", 1, 20240105), ("O3", 1, 20240105)).write.parquet(
        f"{landing_dir}/second"
    )
    with crash_at_commit(f"/{dies_at}/"), pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream() == Counter([(date(2024, 1, 5), 2, 2, 10), (None, 1, 1, 5)])


def test_replayed_micro_batch_is_not_appended_twice(spark, folder, tmp_path):
    class CrashAfterCommitSink(sinks.BronzeSink):
        def apply(self, batch):
            super().apply(batch)
            raise SimulatedCrash

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (landing_dir / name).write_text("HEADER\nO1,X,1,,,,5,1,5\ncut off")
    stream = inputs.read_file_stream(spark, str(landing_dir), SALES, files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        CrashAfterCommitSink(spark, folder, SALES).catch_up(stream)
    sink = sinks.BronzeSink(spark, folder, SALES)
    assert sink.read().count() == 1
    sink.catch_up(stream)
    assert sorted(row.file_name for row in sink.read().collect()) == ["a.csv", "b.csv"]
    assert to_multiset(sink.bronze.read(QUARANTINE).select("line_no")) == {(3,): 2}


def test_fact_stream_reuses_dimension_snapshot_and_quarantines_orphans(
    spark, folder, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    customers_df = table(
        spark, [(10, 1), (11, 1)], "customer_key long, source_customer_id long"
    )
    products_df = table(spark, [(20, "X")], "product_key long, prd_key string")
    sales(spark, ("O1", 1, 20240105), ("O2", 2, 0)).write.parquet(
        f"{landing_dir}/first"
    )
    sinks.FactSink(spark, folder, customers_df, products_df)

    sink = sinks.FactSink(spark, folder, customers_df.limit(0), products_df)
    query = sink.start(
        inputs.read_row_stream(spark, landing_dir, SALES), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row[:3] for row in sink.read().collect()) == [
        ("O1", 10, 20),
        ("O1", 11, 20),
    ]
    assert sink.orphans().select("sls_ord_num", "missing").collect() == [
        ("O2", "customer")
    ]
