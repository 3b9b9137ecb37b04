"""Tests for golden records, using synthetic customers, some with misspelt duplicate accounts."""

import random
from datetime import date, timedelta

import pytest

from tests.support import table
from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tierwright.identity.golden import _generate_candidate_pairs, resolve_customers

PEOPLE, TWINS = 1500, 90
OLD, NEW = date(2020, 1, 1), date(2024, 1, 1)


@pytest.fixture(scope="module")
def resolution(spark):
    rng = random.Random(3)
    crm, demographics, locations = [], [], []

    def generate_name(length):
        return "".join(rng.choices("bdgklmnprstaeiou", k=length)).title()

    def add_account(customer_id, first_name, last_name, gender, birthdate, country):
        crm.append(
            (customer_id, f"K{customer_id:04}", first_name, last_name, "S", gender, OLD)
        )
        demographics.append((f"NASK{customer_id:04}", birthdate, gender))
        locations.append((f"K-{customer_id:04}", country))

    first_names = [generate_name(5) for _ in range(40)]
    for customer_id in range(PEOPLE):
        first_name, last_name, gender = (
            rng.choice(first_names),
            generate_name(8),
            rng.choice("FM"),
        )
        birthdate = date(1960, 1, 1) + timedelta(rng.randrange(9000))
        country = rng.choice(["US", "DE"])
        add_account(
            customer_id,
            first_name,
            last_name,
            gender,
            date(1900, 1, 1) if customer_id > 1000 else birthdate,
            country,
        )
        if customer_id < TWINS:
            name_variant = rng.choice(
                [last_name.upper(), last_name[:3] + last_name[4:], last_name + "y"]
            )
            add_account(
                5000 + customer_id, first_name, name_variant, gender, birthdate, country
            )

    crm += [
        (7000, "K7000", "Zoë", "Oldname", "S", None, OLD),
        (7000, " k7000\t", "\tZoë ", "Newname", "m", "", NEW),
        (7000, None, "ZOE", "Newname", "M", None, OLD),
        (7000, "K7001", "Unrelated", "Sharesanid", "S", "M", OLD),
    ]
    demographics += [
        ("nasNASK7000", date(1980, 5, 5), " female"),
        ("K7000", date(2090, 1, 1), None),
    ]
    locations += [("K-70-00", "U.S."), ("K7000 ", "usa"), ("K7000", "DE")]
    locations += [("K-9999", ""), (None, "DE")]
    feeds = zip((crm, demographics, locations), (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
    result = resolve_customers(
        *(table(spark, rows, feed.schema) for rows, feed in feeds), date(2025, 1, 1)
    )
    people = {row.person_id: row for row in result.people.collect()}
    assert (
        sum(row.source_rows for row in people.values())
        == len(crm + demographics + locations) - 1
    )
    return people, {row.account: row.person_id for row in result.accounts.collect()}


def test_merges_duplicate_accounts_without_false_matches(resolution):
    _, person_by_account = resolution
    merged = {
        account: person
        for account, person in person_by_account.items()
        if account != person
    }
    keyed_accounts = {
        account: person for account, person in merged.items() if account.startswith("K")
    }
    assert keyed_accounts == {f"K{5000 + n}": f"K{n:04}" for n in range(TWINS)}


def test_malformed_keys_and_conflicts_resolve_to_one_golden_record(resolution):
    people, _ = resolution
    assert people["K7000"].asDict() == {
        "person_id": "K7000",
        "source_id": 7000,
        "first_name": "Zoë",
        "last_name": "Newname",
        "marital_status": "M",
        "gender": "Female",
        "birthdate": date(1980, 5, 5),
        "country": "United States",
        "account_count": 2,
        "source_rows": 8,
        "disputed": "first_name,last_name,marital_status,country",
    }


def test_retains_erp_only_customers_and_nulls_placeholder_values(resolution):
    people, _ = resolution
    assert (people["K9999"].source_rows, people["K9999"].country) == (1, None)
    assert people["K1200"].birthdate is None


def test_same_name_and_country_generate_candidates_regardless_of_block_size(spark):
    rows = [(f"K{n}", "ida", "quux", None, None, "peru") for n in range(3)]
    columns = "first_name string, last_name string, birthdate date, source_id long, country string"
    candidates = _generate_candidate_pairs(
        table(spark, rows, f"account string, {columns}")
    )
    assert sorted(candidates.collect()) == [("K0", "K1", 2), ("K0", "K2", 2)]
