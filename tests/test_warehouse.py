"""End-to-end warehouse tests using six small synthetic files and hand-computed expected results."""

import shutil
import uuid
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_tables
from tests.support import SimulatedCrash, to_multiset, crash_at_commit, table
from tierwright import FEEDS, Warehouse, cli
from tierwright.audits import jobs as audits
from tierwright.feeds import CUSTOMERS, LOCATIONS, SALES
from tierwright.plans import checks, erasure, jobs, silver
from tierwright.reports import jobs as reports

RUN_TIME = datetime(2025, 1, 1, 6, 30)
FILES = {
    "customers": [
        "7,K1, Ann ,Lee,M,,2024-02-01",
        "7,K1 ,Old,Name,S,M,2024-01-01",
        ",K2,Bo,Ng,S,m,2024-01-01",
        "9,K3,Cy,Orr,S,M,2024-01-01",
        "8,,No,Key,S,F,2024-01-01",
    ],
    "products": [
        "1,AA-BB-X1,Tent,40,M ,2023-01-01,2022-01-01",
        "2,AA-BB-X1,Tent II,,T ,2024-01-01,",
        "3,CC-DD-X2,Stove,5,,2024-01-01,",
    ],
    "sales": [
        "O1,X1,7,20240107,20240109,20240114,,2,50",
        " O1,X1 ,7,20240107,20240109,20240114,100,2,-50",
        "O2,X2,9,0,,,7,2,",
        "O3,X9,7,20240301,,,5,1,5",
        "O4,X1,7,tomorrow,,,5,1,5",
    ],
    "locations": ["K-1,US", "K1,USA", "K-3,DE", "K-3, "],
    "demographics": ["NASK1,1990-05-01,female", "K3,2090-01-01,F"],
    "categories": ["AA_BB,Shelter,Tents ,Yes"],
}
FACT = Counter(
    [
        ("O1", 2, 1, 20240107, date(2024, 1, 9), date(2024, 1, 14), 2, 50, 100),
        ("O2", 3, 2, None, None, None, 2, 3, 7),
        ("O2", 4, 2, None, None, None, 2, 3, 7),
    ]
)
LAYER_ROW_COUNTS = [5, 3, 4, 4, 2, 1] + [3, 2, 3, 3, 2, 1] + [4, 2, 2, 3]


def reopen(spark, folder) -> Warehouse:
    """Open the warehouse under a unique catalog prefix to simulate a new session."""
    return Warehouse(spark, folder, f"t{uuid.uuid4().hex}_")


@pytest.fixture
def locations(tmp_path):
    for name, lines in FILES.items():
        (tmp_path / "landing" / name).mkdir(parents=True)
        (tmp_path / "landing" / name / "first.csv").write_text(
            "\r\n".join(["HEADER", *lines])
        )
    return {feed: str(tmp_path / "landing" / name) for name, feed in FEEDS.items()}


def test_refresh_builds_star_schema(spark, folder, locations):
    warehouse = reopen(spark, folder)
    warehouse.refresh(locations, RUN_TIME)

    assert sorted(
        warehouse.read("gold", "dim_customer").drop("create_date").collect()
    ) == [
        (1, None, "K2", "Bo", "Ng", "S", "Male", None, None),
        (2, 7, "K1", "Ann", "Lee", "M", "Female", date(1990, 5, 1), "United States"),
        (3, 9, "K3", "Cy", "Orr", "S", "Male", None, "Germany"),
        (4, 9, "K3", "Cy", "Orr", "S", "Male", None, "n/a"),
    ]
    assert sorted(
        row[:10] for row in warehouse.read("gold", "dim_product").collect()
    ) == [
        (1, 2, "X1", "AA_BB", "Shelter", "Tents", "Yes", "Tent II", 0, "Touring"),
        (2, 3, "X2", "CC_DD", None, None, None, "Stove", 5, "n/a"),
    ]
    assert sorted(warehouse.read("gold", "dim_date").collect()) == [
        (date(2024, 1, 7), 20240107, 2024, 1, 1, "January", 7, 1, "Sunday"),
        (date(2024, 3, 1), 20240301, 2024, 1, 3, "March", 1, 6, "Friday"),
    ]
    assert to_multiset(warehouse.star().fact_sales) == FACT
    assert to_multiset(warehouse.silver_rows(SALES).select(silver.LOAD_TIME)) == {
        (RUN_TIME,): 3
    }
    try:
        warehouse.use("gold")
        assert to_multiset(spark.sql("SELECT * FROM fact_sales")) == FACT
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_silver_changes_update_views_but_not_materialized_gold(
    spark, folder, locations
):
    warehouse = reopen(spark, folder)
    warehouse.refresh(locations, RUN_TIME)
    assert to_multiset(warehouse.read("gold", "fact_sales")) == FACT
    warehouse.store_gold()
    single_customer_df = table(
        spark, [(7, "K1", "Ann", "Lee", "M", "F", None)], CUSTOMERS.schema
    )
    warehouse.replace_silver(CUSTOMERS, single_customer_df, RUN_TIME)
    assert [row[:2] for row in warehouse.read("gold", "fact_sales").collect()] == [
        ("O1", 1)
    ]

    reader = reopen(spark, folder)
    reader.attach()
    assert reader.read("gold", "fact_sales").count() == 1
    assert to_multiset(reader.read("gold", "stored_fact_sales")) == FACT


def test_refresh_resumes_after_crash(spark, folder, locations, tmp_path):
    reopen(spark, folder).refresh(locations, RUN_TIME, stop_after="bronze.products")
    for layer in ("bronze", "silver"):
        with crash_at_commit(f"/{layer}/_commits/"), pytest.raises(SimulatedCrash):
            reopen(spark, folder).refresh(locations, RUN_TIME)
    warehouse = reopen(spark, folder)
    warehouse.refresh(locations, RUN_TIME)
    counts = [row.row_count for row in checks.object_counts(warehouse).collect()]
    assert counts == LAYER_ROW_COUNTS

    original_parts = warehouse.silver.parts(CUSTOMERS.table)
    (tmp_path / "landing/sales/second.csv").write_text("HEADER\nO5,X1,7,,,,5,1,5")
    warehouse.refresh(locations, RUN_TIME)
    assert warehouse.silver.parts(CUSTOMERS.table) == original_parts
    assert warehouse.bronze_rows(SALES).count() == 5
    assert warehouse.read("gold", "fact_sales").count() == FACT.total() + 1

    (tmp_path / "landing/sales/third.csv").write_text(
        "HEADER\nO6,X1,7,20240230,,,5,1,5"
    )
    with pytest.raises(ValueError, match="20240230"):
        warehouse.refresh(locations, RUN_TIME, strict=True)
    assert warehouse.read("gold", "fact_sales").count() == FACT.total() + 1


def test_sales_merge_matches_full_rebuild_without_rewriting_files(
    spark, folder, tmp_path
):
    def update_silver(day, merge_sales=True):
        warehouse.rebuild_silver(
            datetime(2025, 1, day), [SALES], merge_sales=merge_sales
        )
        rows = warehouse.silver_rows(SALES).collect()
        return sorted((row.sls_ord_num, row.dwh_create_date.day) for row in rows)

    def ingest_file(name, *lines):
        (tmp_path / name).write_text("\n".join(["HEADER", *lines]))
        warehouse.load_bronze({SALES: str(tmp_path / name)})

    warehouse = reopen(spark, folder)
    ingest_file("first.csv", *FILES["sales"])
    initial_rows = [("O1", 1), ("O2", 1), ("O3", 1)]
    assert update_silver(1) == update_silver(2) == initial_rows
    initial_parts = warehouse.silver.parts(SALES.table)

    ingest_file(
        "second.csv", *FILES["sales"], "O5,X1,7,20240107,,,5,1,5", "O6,X1,7,,,,5,1,5"
    )
    with crash_at_commit("/silver/"), pytest.raises(SimulatedCrash):
        update_silver(3)
    assert warehouse.silver_rows(SALES).count() == len(initial_rows)
    assert update_silver(3) == update_silver(3) == [*initial_rows, ("O5", 3), ("O6", 3)]
    assert warehouse.silver.parts(SALES.table)[:-1] == initial_parts

    merged_rows = to_multiset(warehouse.silver_rows(SALES).drop(silver.LOAD_TIME))
    assert {day for _, day in update_silver(4, merge_sales=False)} == {4}
    assert (
        to_multiset(warehouse.silver_rows(SALES).drop(silver.LOAD_TIME)) == merged_rows
    )


def test_inserts_reach_silver_and_bronze_inserts_survive_silver_drop(
    spark, folder, locations
):
    warehouse = reopen(spark, folder)
    warehouse.refresh(locations, RUN_TIME)
    warehouse.insert("bronze", LOCATIONS.table, table(spark, [("K-8",)], "CID string"))
    spark.sql(
        f"INSERT INTO {warehouse.name('bronze', LOCATIONS.table)} (cid) VALUES ('K-9')"
    )
    assert warehouse.unused_paths() == []

    for feed, column in ((SALES, "sls_ord_num"), (CUSTOMERS, "cst_key")):
        warehouse.insert(
            "silver", feed.table, table(spark, [("late",)], f"{column} string")
        )
        (row,) = warehouse.silver_rows(feed).filter(f"{column} = 'late'").collect()
        assert abs(row.dwh_create_date - datetime.now()).days < 1
    with pytest.raises(ValueError, match="no column mistyped"):
        warehouse.insert("silver", SALES.table, table(spark, [], "mistyped string"))

    for _ in range(2):
        warehouse.drop_silver()
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.prefix}silver")
        .filter("NOT isTemporary")
        .isEmpty()
    )
    warehouse.rebuild_silver(RUN_TIME)
    assert {"K8", "K9"} < {
        row.cid for row in warehouse.silver_rows(LOCATIONS).collect()
    }
    assert warehouse.bronze_rows(LOCATIONS).count() == len(FILES["locations"]) + 2
    assert not [path for path in warehouse.unused_paths() if "/bronze/" in path]
    assert to_multiset(warehouse.read("gold", "fact_sales")) == FACT


def test_withdrawn_delivery_is_removed_from_all_layers_and_not_reloaded(
    spark, folder, locations, tmp_path
):
    bad_delivery = {
        "customers": "7,K1,Wrong,Name,M,M,2024-11-01",
        "sales": "O9,X1,7,,,,5,1,5\ncut off",
    }
    for name, lines in bad_delivery.items():
        (tmp_path / "landing" / name / "2024-11-30").mkdir()
        (tmp_path / "landing" / name / "2024-11-30" / "a.csv").write_text(
            f"HEADER\n{lines}"
        )
    warehouse = reopen(spark, folder)
    warehouse.refresh(locations, RUN_TIME)
    warehouse.withdraw(date(2024, 11, 30), RUN_TIME)
    unused_paths = warehouse.unused_paths()
    warehouse.withdraw(date(2024, 11, 30), RUN_TIME)
    warehouse.refresh(locations, RUN_TIME, merge_sales=True)

    assert warehouse.unused_paths() == unused_paths
    assert to_multiset(warehouse.read("gold", "fact_sales")) == FACT
    assert (
        warehouse.silver_rows(CUSTOMERS).filter("cst_id = 7").first().cst_firstname
        == "Ann"
    )
    assert warehouse.read("bronze", "rejected_lines").count() == 1


def test_erasure_removes_pii_from_all_stored_files(spark, folder, locations, tmp_path):
    def find_files_with_pii():
        paths = tmp_path.glob("store/**/*.parquet")
        contents = {path: str(pq.ParquetFile(path).read()) for path in paths}
        return [
            path
            for path, text in contents.items()
            if "Lee" in text or "1990-05-01" in text
        ]

    warehouse = reopen(spark, folder)
    warehouse.refresh(locations, RUN_TIME)
    source_dfs = warehouse.bronze_rows(CUSTOMERS), warehouse.silver_rows(SALES)
    expired_numbers = erasure.find_expired_customer_numbers(
        *source_dfs, date(2024, 3, 2)
    ).collect()
    assert sorted(expired_numbers) == [("K1",), ("K2",)] and find_files_with_pii()

    expired_df = table(spark, expired_numbers, "number string")
    assert erasure.erase_customers(warehouse, expired_df, RUN_TIME) == []
    assert not find_files_with_pii()
    assert to_multiset(warehouse.read("gold", "fact_sales")) == FACT
    stored_paths = set(tmp_path.glob("store/**/*"))
    erasure.erase_customers(warehouse, expired_df, RUN_TIME)
    assert set(tmp_path.glob("store/**/*")) == stored_paths

    remaining_paths = erasure.erase_customers(
        reopen(spark, folder), table(spark, [("K3",)], "number string"), RUN_TIME
    )
    assert len(remaining_paths) == 6 and all(path.exists() for path in stored_paths)


def test_jobs_run_on_stored_warehouse_tables(spark, folder, locations):
    reopen(spark, folder).refresh(locations, RUN_TIME, stop_after="silver.sales")
    assert to_multiset(jobs.gold_fact_sales(spark, folder)) == FACT
    assert all(
        "/silver/" in path for path in jobs.gold_dim_date(spark, folder).inputFiles()
    )
    assert audits.audit_untrimmed(spark, folder).collect() == [("Ann",)]
    balanced_rows = sorted(
        row[:3] for row in jobs.gold_balanced_fact(spark, folder).collect()
    )
    assert balanced_rows == [("O1", 2, 1), ("O2", 3, 2), ("O3", 2, 0)]


def test_unused_paths_are_safe_to_delete(spark, folder, locations, capsys):
    warehouse = reopen(spark, folder)
    for day in (1, 2):
        warehouse.refresh(locations, datetime(2025, 1, day))
    cli.main(["unused", folder, "--prefix", warehouse.prefix])
    unused_paths = capsys.readouterr().out.splitlines()
    assert len(unused_paths) == len(FEEDS)
    for path in unused_paths:
        shutil.rmtree(path.removeprefix("file:"))
    assert to_multiset(warehouse.read("gold", "fact_sales")) == FACT


def test_warehouses_cannot_share_catalog_prefix(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, f"{tmp_path}/first 100%/", "taken_")
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, f"{tmp_path}/second", "taken_")


def test_strict_rebuild_leaves_silver_unchanged_on_invalid_date(
    spark, folder, tmp_path
):
    def rebuild(name, day):
        data_dir = write_tables(
            tmp_path / name, {SALES.table: [(name, "X", 1, day, 0, None, 5, 1, 5)]}
        )
        violations = jobs.silver_sales_strict(spark, data_dir, folder).collect()
        stored_df = reopen(spark, folder).silver.read(
            SALES.table, silver.SCHEMAS[SALES]
        )
        return violations, [row.sls_ord_num for row in stored_df.collect()]

    assert rebuild("first", 20240229) == ([], ["first"])
    assert rebuild("bad", 20240230) == (
        [("sls_order_dt", 20240230, 1, "bad")],
        ["first"],
    )
    assert rebuild("second", 2024023) == ([], ["second"])


def test_export_partitions_by_year_and_overwrites_previous_export(
    spark, folder, data_root
):
    first_df, second_df = (
        reports.export_flat_sales(spark, f"{data_root}/sf0.001", folder) for _ in "12"
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    years = {row.order_year for row in second_df.collect()}
    assert None in years
    assert len({path.split("/")[-2] for path in second_df.inputFiles()}) == len(years)


def test_cli_commands(spark, folder, locations, tmp_path, data_root, capsys):
    cli.main(
        ["refresh", folder, "--landing", str(tmp_path / "landing"), "--prefix", "shop_"]
    )
    assert to_multiset(spark.table("shop_gold.fact_sales")) == FACT
    cli.main(
        [
            "run",
            "count_rows",
            f"{data_root}/sf0.001",
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 6
    query_args = ["--prefix", "reader_", "--output", str(tmp_path / "fact")]
    cli.main(["query", folder, "SELECT * FROM reader_gold.fact_sales", *query_args])
    assert to_multiset(spark.read.parquet(str(tmp_path / "fact"))) == FACT
    cli.main(["jobs"])
    assert "refresh_warehouse" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="nothing found"):
        cli.main(["refresh", folder, "--feed", f"sales={tmp_path}/mistyped"])
    with pytest.raises(SystemExit, match="nothing found"):
        cli.main(["query", f"{tmp_path}/mistyped", "SELECT 1"])


def test_cli_sets_job_parameters(spark, tmp_path, data_root):
    run_args = [
        "run",
        "preview_rows",
        f"{data_root}/sf0.001",
        "--output",
        str(tmp_path / "rows"),
    ]
    cli.main([*run_args, "--set", "n=3"])
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3
    for setting, expected_error in (
        ("n=few", "cannot read"),
        ("data_dir=x", "no parameter"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            cli.main([*run_args, "--set", setting])
