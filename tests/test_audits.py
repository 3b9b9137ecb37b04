"""Tests for audits, using small synthetic inputs and hand-computed expected results."""

from datetime import date

from tests.support import table
from tierwright.audits import deliveries, matching
from tierwright.sources.tables import ARCHIVE_SCHEMA

MONDAY = date(2024, 10, 7)
TUESDAY = date(2024, 10, 8)


def make_archive(spark, files: dict[tuple, list[str]]):
    lines = [
        (*file, *line)
        for file, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    return table(spark, [(n, *line) for n, line in enumerate(lines)], ARCHIVE_SCHEMA)


def test_detects_unrecognised_repeated_and_reordered_headers(spark):
    files = {
        ("locations", MONDAY, "fine"): ["\ufeffCID,CNTRY\r", "K1,DE", "cntry,cid"],
        ("locations", MONDAY, "swapped"): ["cntry,cid", "DE,K1"],
        ("locations", MONDAY, "bare"): ["K1,DE", "K2,DE"],
        ("locations", MONDAY, "joined"): ["cid,cntry", "K1,DE", "cid,cntry\r"],
        ("returns", MONDAY, "other feed"): ["anything"],
    }
    issues_df = deliveries.find_header_issues(make_archive(spark, files))
    assert sorted(issues_df.select("file_name", "line_no", "issue").collect()) == [
        ("bare", 1, "unrecognised"),
        ("joined", 3, "repeated"),
        ("swapped", 1, "reordered"),
    ]


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = {
        ("locations", MONDAY, "z"): ["cid,cntry", "K1,DE", "K2,US"],
        ("locations", TUESDAY, "again"): ["CID,CNTRY\r", "K1,DE\r", "K2,US\r"],
        ("locations", TUESDAY, "z"): ["cid,cntry", "K1,DE", "K2,US"],
        ("locations", TUESDAY, "reversed"): ["cid,cntry", "K2,US", "K1,DE"],
        ("locations", TUESDAY, "shorter"): ["cid,cntry", "K1,DE"],
        ("locations", MONDAY, "empty"): ["cid,cntry"],
        ("locations", TUESDAY, "empty"): ["cid,cntry"],
        ("categories", TUESDAY, "other feed"): ["cid,cntry", "K1,DE", "K2,US"],
    }
    assert sorted(
        deliveries.find_duplicate_files(make_archive(spark, files)).collect()
    ) == [
        ("locations", TUESDAY, "again", 2, MONDAY, "z"),
        ("locations", TUESDAY, "z", 2, MONDAY, "z"),
    ]


def test_matches_misspelt_product_keys_to_known_keys(spark):
    known_keys = table(
        spark, [("A-1",), ("A-1",), ("B-1",), ("B1",), ("",)], "prd_key string"
    )
    lines = [
        ("A-1", 1),
        ("a-1\t", 2),
        ("a-1\t", None),
        ("b 1", 4),
        ("B1", 8),
        ("C", 9),
        ("-", 9),
    ]
    sales = table(spark, lines, "sls_prd_key string, sls_sales int")
    assert sorted(matching.find_misspelt_product_keys(sales, known_keys).collect()) == [
        ("a-1\t", "A-1", 1, 2, 2),
        ("b 1", "B-1", 2, 1, 4),
    ]
