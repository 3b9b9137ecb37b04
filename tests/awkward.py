"""Generate a small synthetic dataset in which nearly every row is an edge case."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tierwright.sources.tables import ARCHIVE_SCHEMA, ARCHIVE_TABLE

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

CUSTOMER_IDS = [None, -5, 0, 2**63 - 1, -(2**63), *range(1, 30)]
CUSTOMER_NUMBERS = [f"K{n}" for n in range(40)] + [
    "",
    "  ",
    " K1",
    "K1 ",
    "k1",
    "K2\t",
    "Ｋ3",
    "𝒦4",
    None,
]
NAMES = [None, "", " ", "Ann", " Ann", "Ann ", "ANN", "Anna", "\tBo", "Bo\u00a0"]
NAMES += ["Zoë", "Zoe\u0308", "𝒜nn", "ΟΔΟΣ", "İpek", "x" * 300, "x" * 299 + "y"]
SHORT_PRODUCT_KEYS = [f"P{n}" for n in range(14)] + ["", "p1", "P1\t"]
FULL_PRODUCT_KEYS = [
    f"{cat}-{key}" for cat in ("AA-BB", "CC-DD") for key in SHORT_PRODUCT_KEYS
]
FULL_PRODUCT_KEYS += [None, "", "AA", " AA-BB-P1", "AA-BB-P1  ", "AA-BB_P2", "ZZ-ZZ-P3"]
DATES = [None, date(2020, 2, 29), date(2023, 1, 1), date(2023, 1, 2), date(2024, 11, 5)]
BIRTHDATES = [
    None,
    date(1900, 1, 1),
    date(1985, 1, 1),
    date(1985, 1, 2),
    date(2025, 1, 1),
]
BIRTHDATES += [date(2025, 1, 2)]
TIMESTAMPS = [
    None,
    datetime(2023, 1, 1),
    datetime(2023, 1, 1, 23, 59, 59),
    datetime(2023, 1, 2),
]
TIMESTAMPS += [
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 2, 29, 12),
    datetime(2024, 12, 1),
]
INT_DATES = [
    20230101,
    20230102,
    20230131,
    20230228,
    20240101,
    20240229,
    20240401,
    20240705,
] * 3
INT_DATES += [None, 0, 20230229, 20231301, 20230100, 2023011, 202301011]
INT_DATES += [-1234567, -20230101, INT_MIN]
MEASURE_VALUES = [1, 2, 3, 7, 10, 20, 100] * 3 + [
    None,
    0,
    -1,
    -7,
    50_000,
    INT_MAX,
    INT_MIN,
]
GENDERS = [None, "", "F", "M", " m ", "f", "Male", "FEMALE", "M/F", "Mä", "M\u00a0"]
PRODUCT_LINES = [None, "M ", "r", "S", " T", "Z"]
COUNTRIES = [None, "", " ", "DE", "de ", "US", "usa", " Peru", "DE\t"]
ORDER_NUMBERS = [f"O{n}" for n in range(60)] + [None, "", " O1", "O1 ", "o1"]
SALES_PRODUCT_KEYS = SHORT_PRODUCT_KEYS + [None, " P1 ", "unknown"]
PREFIXED_CUSTOMER_NUMBERS = CUSTOMER_NUMBERS + [
    "NASK1",
    "nasK2 ",
    "NASNASK3",
    " NASK4",
    "NAS",
]
CATEGORY_IDS = ["AA_BB", " AA_BB ", "CC_DD", "EE_FF", None]

# Maps each feed to its row count and the values to sample for each column.
VALUE_POOLS = {
    CUSTOMERS: (
        110,
        [
            CUSTOMER_IDS,
            CUSTOMER_NUMBERS,
            NAMES,
            NAMES,
            [None, "M", " S ", ""],
            GENDERS,
            DATES,
        ],
    ),
    PRODUCTS: (
        45,
        [
            CUSTOMER_IDS,
            FULL_PRODUCT_KEYS,
            NAMES,
            MEASURE_VALUES,
            PRODUCT_LINES,
            TIMESTAMPS,
            TIMESTAMPS,
        ],
    ),
    SALES: (
        500,
        [
            ORDER_NUMBERS,
            SALES_PRODUCT_KEYS,
            CUSTOMER_IDS + [1] * 15,
            *[INT_DATES] * 3,
            *[MEASURE_VALUES] * 3,
        ],
    ),
    LOCATIONS: (70, [CUSTOMER_NUMBERS + ["K-1", "-K-2 -", "-"], COUNTRIES]),
    DEMOGRAPHICS: (70, [PREFIXED_CUSTOMER_NUMBERS, BIRTHDATES, GENDERS]),
    CATEGORIES: (6, [CATEGORY_IDS, NAMES[:5], NAMES[:5], ["Yes", None]]),
}
EDGE_CASE_FIELDS = [
    " 7",
    "7 ",
    "+7",
    "007",
    "7.0",
    "1e3",
    "٣",
    "2147483648",
    "9223372036854775808",
    "-",
]
EDGE_CASE_FIELDS += [
    "2023-02-30",
    "2023-1-5",
    "2023-01-05T10:00:00",
    "2023-01-05 24:00:00",
    '"',
    "7\r",
]
MALFORMED_LINES = ["", "   ", "\t", "\r", ",", ",,,", "\ufeffid,name", "a\rb,c"]
FILE_NAMES = [
    "plain.csv",
    "_hidden.csv",
    "two words+%20=[ü]*.csv",
    "007",
    "in/side.csv",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each source table as Parquet. Tables missing from `tables` are written empty."""
    schemas = {feed.table: feed.schema for feed in FEEDS.values()} | {
        ARCHIVE_TABLE: ARCHIVE_SCHEMA
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        rows = [dict(zip(schema.fieldNames(), row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Sample rows from small edge-case pools to produce many ties, duplicates and conflicts."""
    rng = random.Random(seed)
    tables, lines = {}, []
    for feed, (num_rows, pools) in VALUE_POOLS.items():
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(2 * num_rows)]
        tables[feed.table] = rows[:num_rows] + rows[: num_rows // 10]
        for file_index, file_name in enumerate(FILE_NAMES):
            csv_lines = [
                _make_csv_line(rng, rng.choice(rows)) for _ in range(num_rows // 8 + 2)
            ]
            file_date = date(2024, 10, 1 + (file_index + len(feed.name)) % 3)
            file_key = (feed.name, file_date, f"{file_name}.{feed.name}")
            lines += [
                (*file_key, line_no, text)
                for line_no, text in enumerate(csv_lines, start=1)
            ]
    lines += [("sales", date(2024, 10, 9), "header only", 1, "sls_ord_num")]
    lines += [("Sales", date(2024, 10, 1), "misnamed", n, "a,b") for n in (1, 2)]
    lines += [("locations", date(2024, 10, 1), "", n, "K5,Chile") for n in (2, 3)]
    rng.shuffle(lines)
    return tables | {
        ARCHIVE_TABLE: [(line_id, *line) for line_id, line in enumerate(lines)]
    }


def _make_csv_line(rng: random.Random, row: tuple) -> str:
    fields = ["" if value is None else str(value) for value in row]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    text = rng.choice(MALFORMED_LINES) if rng.random() < 0.15 else ",".join(fields)
    return text + rng.choice(["", "\r"])
