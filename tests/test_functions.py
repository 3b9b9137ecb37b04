"""Tests for data cleaning rules, using hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from tests.awkward import INT_MAX, INT_MIN
from tests.support import settings, table
from tierwright.functions import codes, dates, fields, keys, money, text


def assert_rule_outputs(spark, rule, cases: dict, data_type="string"):
    df = table(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", rule(F.col("value"))).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_and_price_are_both_repaired_from_raw_values(spark, ansi):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (0, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (20, 2, -10): (20, 10),
        (7, 2, None): (7, 3),
        (-7, 2, None): (None, -3),
        (100, 2, 0): (0, 50),
        (None, 2, -10): (20, None),
        (-20, 2, -10): (20, -10),
        (20, 0, None): (20, None),
        (20, 0, 10): (0, 10),
        (20, None, 10): (20, 10),
        (20, -2, 10): (-20, 10),
        (None, 2, None): (None, None),
        (1, 100_000, 100_000): (10**10, 100_000),
        (1, INT_MAX, INT_MAX): (None, INT_MAX),
        (INT_MIN, -1, INT_MIN): (INT_MIN, -INT_MIN),
    }
    df = table(spark, list(cases), "amount int, quantity int, price int")
    measures = [F.col(column) for column in df.columns]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        repaired_df = df.select(
            "*", money.repair_amount(*measures), money.repair_price(*measures)
        )
        assert {row[:3]: row[3:] for row in repaired_df.collect()} == cases


def test_gender_codes(spark):
    unknown = dict.fromkeys(["", None, "x", "\tM"], "n/a")
    assert_rule_outputs(
        spark,
        codes.crm_gender,
        {" f ": "Female", "M": "Male", "Male": "n/a", **unknown},
    )
    assert_rule_outputs(
        spark,
        codes.erp_gender,
        {"female ": "Female", "F": "Female", "MALE": "Male", **unknown},
    )


def test_crm_gender_takes_precedence_when_known(spark):
    pairs = [("Male", "Female"), ("n/a", "Female"), ("n/a", None)]
    df = table(spark, pairs, "crm string, erp string").select(
        codes.resolved_gender("crm", "erp")
    )
    assert [row[0] for row in df.collect()] == ["Male", "Female", "n/a"]


def test_product_lines(spark):
    known = {"M ": "Mountain", "r": "Road", "S ": "Other Sales", "T": "Touring"}
    assert_rule_outputs(spark, codes.product_line, {**known, "Z": "n/a", None: "n/a"})


def test_unmapped_countries_pass_through(spark):
    known = {
        "DE": "Germany",
        "de": "Germany",
        "US": "United States",
        " USA ": "United States",
    }
    assert_rule_outputs(
        spark, codes.country_name, {**known, " ": "n/a", None: "n/a", " peru ": "peru"}
    )


def test_product_keys_are_split_before_trimming(spark):
    assert_rule_outputs(
        spark,
        keys.category_id,
        {"AA-BB-CC-1": "AA_BB", "AA ": "AA", " AA-BB-CC-1": " AA_B"},
    )
    assert_rule_outputs(
        spark,
        keys.short_product_key,
        {"AA-BB-C-1 ": "C-1", "AA-BB": "", " AA-BB-C-1": "-C-1"},
    )


def test_erp_keys(spark):
    assert_rule_outputs(
        spark, keys.without_separators, {"C-U-01": "CU01", " c-1 -": " c1", "-": ""}
    )
    prefixed = {
        "NASCU1": "CU1",
        "nasCU1 ": "CU1",
        "NASNAS1": "NAS1",
        "NAS": "",
        " NAS1": " NAS1",
    }
    assert_rule_outputs(spark, keys.without_prefix, prefixed)
    assert_rule_outputs(
        spark,
        keys.folded_customer_key,
        {" nasNASk-u 1\t": "KU1", "NAS": None, "-": None},
    )


def test_integer_date_parsing_matches_python_datetime(spark):
    def parse_date(number):
        try:
            return date(number // 10_000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    numbers = [
        year * 10_000 + month_day
        for year in years
        for month_day in (*range(1400), 9999)
    ]
    malformed = dict.fromkeys(
        [None, 0, 9991231, 2024015, 202401051, -20240105, INT_MIN, INT_MAX]
    )
    assert_rule_outputs(
        spark,
        dates.date_from_int,
        {n: parse_date(n) for n in numbers} | malformed,
        "int",
    )


def test_impossible_date_check_only_flags_eight_character_values(spark):
    unflagged = dict.fromkeys([20240229, 0, 2024015, -20240105], False)
    assert_rule_outputs(
        spark,
        dates.is_impossible_date,
        {20240230: True, -1234567: True, **unflagged},
        "int",
    )


def test_null_if_future_preserves_current_date(spark):
    today = date(2025, 1, 1)
    cases = {date(2025, 1, 2): None, today: today, date(1890, 1, 1): date(1890, 1, 1)}
    assert_rule_outputs(
        spark, lambda value: dates.null_if_future(value, today), cases, "date"
    )


def test_age_increments_on_birthday(spark):
    ages = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 2, 28): 0,
        None: None,
    }
    assert_rule_outputs(
        spark,
        lambda birthdate: dates.age_in_years(birthdate, date(2025, 2, 28)),
        ages,
        "date",
    )


def test_calendar_fields_handle_date_skipped_by_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        dates_df = table(spark, [(date(2011, 12, 30),), (date(2024, 1, 7),)], "d date")
        assert dates_df.select(*dates.calendar_fields("d").values()).collect() == [
            (20111230, 2011, 4, 12, "December", 30, 6, "Friday"),
            (20240107, 2024, 1, 1, "January", 7, 1, "Sunday"),
        ]


def test_word_search_matches_whole_words(spark):
    cases = dict.fromkeys(["M", " m ", "m.", "F/M", "m_x"], True)
    cases |= dict.fromkeys(["Male", "M2", "Mä", ""], False)
    assert_rule_outputs(spark, lambda value: text.contains_word(value, "M"), cases)


def test_padding_check_can_ignore_trailing_spaces(spark):
    cases = {" Ann": True, "Ann ": True, "Ann": False, "  ": False, "\tAnn": False}
    assert_rule_outputs(spark, text.is_padded, cases)
    assert_rule_outputs(
        spark,
        lambda value: text.is_padded(value, trailing=False),
        cases | {"Ann ": False},
    )


def test_name_comparison_ignores_case_accents_and_whitespace(spark):
    assert_rule_outputs(
        spark,
        text.letters_only,
        {"Zoë": "zoe", "ZOË": "zoe", "Z'o e": "zoe", "-": None},
    )
    assert_rule_outputs(spark, text.tidied, {"\tAnn   Lee ": "Ann Lee", " ": None})


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7, "": None},
            [" 7", "7\r", "7.0", "٣", "2147483648"],
        ),
        (LongType(), {"2147483648": 2**31}, ["-", "1e3", "9223372036854775808"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {
                "2024-01-05": datetime(2024, 1, 5),
                "2024-01-05 23:59:59": datetime(2024, 1, 5, 23, 59, 59),
            },
            [
                "2024-01-05T10:00:00",
                "2024-01-05 24:00:00",
                "2024-01-05 10:00:60",
                "2024-01-05 ",
            ],
        ),
    ],
)
def test_field_parsing_requires_exact_format(spark, kind, readable, unreadable):
    assert_rule_outputs(spark, lambda value: fields.parse_field(value, kind), readable)
    expected = dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)
    assert_rule_outputs(spark, lambda value: fields.is_parseable(value, kind), expected)
