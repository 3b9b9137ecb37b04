"""Tests for loading delimited files into Bronze, using synthetic valid and malformed files."""

import gzip
import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support import SimulatedCrash, to_multiset, crash_at_commit, settings, table
from tierwright.feeds import DEMOGRAPHICS, LOCATIONS
from tierwright.plans.bronze import LEDGER, QUARANTINE, Bronze, FaultyFile
from tierwright.sources import delimited, landing
from tierwright.sources.tables import ARCHIVE_SCHEMA


def deliver(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_every_line_is_skipped_accepted_or_rejected(spark, folder, tmp_path):
    lines = [
        "",
        "K1,1990-01-05, F \r",
        "  ",
        "\t",
        '"K2",,',
        "K3,1990-02-30,M",
        "cid,bdate,gen",
    ]
    lines += ['"K,4",1990-01-05,M', "K5,,a\rb\r\r", ",,"]
    bronze = Bronze(spark, folder)
    bronze.load({DEMOGRAPHICS: deliver(tmp_path / "people.txt", "\n".join(lines))})

    assert to_multiset(
        bronze.read(DEMOGRAPHICS.table).select(DEMOGRAPHICS.columns)
    ) == Counter(
        [
            ("K1", date(1990, 1, 5), " F "),
            ('"K2"', None, None),
            ("K5", None, "a\rb\r"),
            (None,) * 3,
        ]
    )
    assert sorted(
        bronze.read(QUARANTINE).select("line_no", "reason", "bad_column").collect()
    ) == [
        (4, "field_count", None),
        (6, "bad_date", "bdate"),
        (7, "bad_date", "bdate"),
        (8, "field_count", None),
    ]
    (entry,) = bronze.read(LEDGER).drop(*landing.FILE_VERSION).collect()
    assert entry == ("demographics", None, "people.txt", 10, 2, 4, 4)


def test_loads_gzip_file_and_rejects_lines_with_invalid_encoding(
    spark, folder, tmp_path
):
    content = "cid,cntry\r\nK1,Perú\r\n".encode() + "K2,Perú\r\n".encode("latin-1")
    (tmp_path / "places.csv.gz").write_bytes(gzip.compress(content))
    bronze = Bronze(spark, folder)
    bronze.load({LOCATIONS: str(tmp_path / "*.gz")})
    assert bronze.read(LOCATIONS.table).select("cntry").collect() == [("Perú",)]
    assert [row[3:7] for row in bronze.read(QUARANTINE).collect()] == [
        (3, "bad_encoding", None, "K2,Per\ufffd")
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, folder, tmp_path):
    paths = [
        deliver(tmp_path / name, "".join(f"{n},Peru\n" for n in range(1, 5001)))
        for name in "ab"
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "7000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        lines_df = delimited.read_lines(spark, {LOCATIONS: paths}, folder)
    assert to_multiset(lines_df.select("file_name", "line_no", "line_text")) == Counter(
        (name, n, f"{n},Peru") for name in "ab" for n in range(1, 5001)
    )


def test_file_restored_in_chunks_round_trips(spark, folder):
    texts = ["head", "a,b", "", "\ufeffa,b", "c,d", " ", "", "e,f"]
    lines = [
        ("locations", date(2024, 1, 1), "a b/ü+%.csv", n, t)
        for n, t in enumerate(texts, 1)
    ]
    lines += [
        lines[0],
        lines[1],
        (*lines[0][:3], 13, "before a gap"),
        (*lines[0][:3], 15, "1,2"),
    ]
    archive_df = table(
        spark, [(i, *line) for i, line in enumerate(reversed(lines))], ARCHIVE_SCHEMA
    )
    restored_paths = landing.restore_files(
        archive_df, f"{folder}/files", lines_per_piece=3
    )
    actual_df = delimited.read_lines(
        spark, {LOCATIONS: [restored_paths[LOCATIONS]]}, folder
    )
    assert to_multiset(
        actual_df.drop("reason", "bad_column", *landing.FILE_VERSION)
    ) == Counter(lines)


def test_heavily_duplicated_archive_lines_all_load_from_few_files(
    spark, folder, tmp_path
):
    texts = {1: "cid,cntry", 2: "\ufeffK1,DE", 3: "cut off", 9: "cut off too"}
    lines = [
        ("locations", date(2024, 1, 1), "a.csv", *line) for line in texts.items()
    ] * 500
    archive_df = table(
        spark, [(i, *line) for i, line in enumerate(lines)], ARCHIVE_SCHEMA
    )
    bronze = Bronze(spark, folder)
    bronze.load(landing.restore_files(archive_df, str(tmp_path / "files")))
    assert len(list(tmp_path.glob("files/**/*.txt"))) == 2
    assert to_multiset(bronze.read(LOCATIONS.table).select(LOCATIONS.columns)) == {
        ("\ufeffK1", "DE"): 500
    }
    assert bronze.read(LEDGER).first()[3:7] == (2000, 500, 1000, 500)
    assert to_multiset(bronze.read(QUARANTINE).select("line_no")) == {
        (3,): 500,
        (9,): 500,
    }


def test_each_file_loads_exactly_once_after_crash_and_retries(spark, folder, tmp_path):
    landing_dir = tmp_path / "inbox"
    feed_paths = {
        LOCATIONS: str(landing_dir),
        DEMOGRAPHICS: str(tmp_path / "nothing yet"),
    }
    deliver(landing_dir / "2024-10-01" / "a [1]+%20.csv", "cid,cntry\nK1,DE\n")
    Bronze(spark, folder).load(feed_paths)
    for name in ("2024-10-01/sent again.csv", "2024-10-02/a [1]+%20.csv"):
        deliver(landing_dir / name, "cid,cntry\nK1,DE\n")
    deliver(landing_dir / "2024-10-02" / "header.csv", "cid,cntry")

    with crash_at_commit("files"), pytest.raises(SimulatedCrash):
        Bronze(spark, folder).load(feed_paths)
    bronze = Bronze(spark, folder)
    assert bronze.read(LOCATIONS.table).count() == 1
    for _ in range(2):
        bronze.load(feed_paths, files_per_commit=2)

    assert len(bronze.journal.parts(LEDGER)) == 3
    assert bronze.read(LEDGER).count() == 4
    assert sorted(
        bronze.read(LOCATIONS.table).select("delivered_on", "file_name").collect()
    ) == [
        (date(2024, 10, 1), "a [1]+%20.csv"),
        (date(2024, 10, 1), "sent again.csv"),
        (date(2024, 10, 2), "a [1]+%20.csv"),
    ]


def test_loads_files_with_same_name_in_different_directories(spark, folder, tmp_path):
    bronze = Bronze(spark, folder)
    subdirs = ["2024-10-15/east", "2024-10-16/east", "2024/10/16/west"]
    for subdir in subdirs:
        deliver(tmp_path / "inbox" / subdir / "loc.csv", f"cid,cntry\n{subdir},DE\n")
        bronze.load({LOCATIONS: str(tmp_path / "inbox")})
    actual = bronze.read(LOCATIONS.table).collect()
    assert sorted((row.cid, row.delivered_on.day) for row in actual) == [
        *zip(subdirs, (15, 16, 16))
    ]


def test_overwritten_file_is_reloaded_even_with_identical_content(
    spark, folder, tmp_path
):
    for mtime, cid in enumerate(["K1", "K2", "K2"], 1):
        path = deliver(tmp_path / "loc.txt", f"cid,cntry\n{cid},DE\n")
        os.utime(path, (mtime, mtime))
        for _ in range(2):
            Bronze(spark, folder).load({LOCATIONS: path})
    loaded_df = Bronze(spark, folder).read(LOCATIONS.table)
    assert to_multiset(loaded_df.select("cid")) == {("K1",): 1, ("K2",): 2}


def test_reports_hidden_files_that_spark_would_skip(spark, folder, tmp_path):
    landing_dir = tmp_path / "inbox"
    bronze = Bronze(spark, folder)
    for name in ("a.csv", "_SUCCESS", ".a.csv.upload"):
        deliver(landing_dir / name, "cid,cntry\nK1,DE\n")
    with pytest.warns(UserWarning, match="upload"):
        bronze.load({LOCATIONS: str(landing_dir)})
    deliver(landing_dir / "2024-10-15" / "east" / "_late.csv", "cid,cntry\nK2,DE\n")
    with pytest.raises(landing.HiddenFiles, match="_late.csv"):
        bronze.load({LOCATIONS: str(landing_dir)})


def test_rejects_restored_files_with_same_date_and_name(spark, folder, tmp_path):
    archive_df = table(
        spark, [(1, "locations", date(2024, 1, 1), "a.csv", 1, "cid")], ARCHIVE_SCHEMA
    )
    for subdir in ("north", "south"):
        landing.restore_files(archive_df, str(tmp_path / "inbox" / subdir))
    with pytest.raises(ValueError, match="share a day and a name"):
        Bronze(spark, folder).load({LOCATIONS: str(tmp_path / "inbox")})


def test_rejected_file_loads_after_in_place_correction(spark, folder, tmp_path):
    landing_dir = tmp_path / "inbox"
    bronze = Bronze(spark, folder)
    deliver(landing_dir / "header.csv", "cid,cntry")
    deliver(landing_dir / "half.csv", "cid,cntry\nK1,DE\n\n\nK2;DE\n")
    deliver(landing_dir / "changed.csv", "cid;cntry\nK3;DE\nK4;DE\n")
    with pytest.raises(FaultyFile, match="2 of 2 records .* changed.csv"):
        bronze.load({LOCATIONS: str(landing_dir)}, max_rejected=0.5)
    assert bronze.read(LEDGER).isEmpty()

    deliver(landing_dir / "changed.csv", "cid,cntry\nK3,DE\nK4,DE\n")
    bronze.load({LOCATIONS: str(landing_dir)}, max_rejected=0.5)
    assert sorted(row.cid for row in bronze.read(LOCATIONS.table).collect()) == [
        "K1",
        "K3",
        "K4",
    ]
