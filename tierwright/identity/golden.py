"""Build one golden record per person from the CRM and ERP customer tables.

1. Rows with the same key after normalizing case, padding and prefixes form an *account*.
2. Similar accounts become candidate pairs, which a learned model scores to find matches.
3. Each connected component of matched accounts forms a *person*. One survivorship rule applies to
   all fields: take the latest CRM value, or else the most frequent of the undated ERP values.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions import codes
from tierwright.functions.keys import folded_customer_key
from tierwright.functions.text import letters_only, tidied
from tierwright.identity import linkage
from tierwright.operators.components import connected_components
from tierwright.operators.joins import lookup_join, union_all
from tierwright.operators.similarity import MAX_EDITS, find_similar_pairs
from tierwright.sources.scratch import stage

NAME_FIELDS = ("first_name", "last_name")
FIELDS = ("source_id", *NAME_FIELDS, "marital_status", "gender", "birthdate", "country")
# Sentinel value that the ERP uses for an unknown birth date.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)


@dataclass(frozen=True)
class ResolutionResult:
    """The golden records and the account-to-person mapping."""

    people: DataFrame
    """`person_id`, the `FIELDS`, `account_count`, `source_rows`, and the `disputed` fields."""
    accounts: DataFrame
    """`account`, `person_id`, and the `match_probability` of its best link, if it has one."""


def resolve_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    today: date,
    min_probability: float = 0.9,
) -> ResolutionResult:
    """Resolve the three raw customer tables into golden records.

    A CRM row without a key still has an ID and a name, so it becomes its own account. ERP rows
    without a key cannot be attributed to a customer and are the only rows dropped.
    """
    votes = stage(
        _count_field_votes(
            _standardize_records(customers, demographics, locations, today)
        )
    )
    accounts = stage(
        _apply_survivorship(votes, "account").withColumn(
            "comparable", _normalize_match_fields()
        )
    )
    scored_pairs = _score_candidate_pairs(accounts.select("account", "comparable.*"))
    matches = stage(scored_pairs.filter(F.col("probability") >= min_probability))

    components = connected_components(matches.select("a", "b"))
    person_ids = components.groupBy("component").agg(F.min("node").alias("person_id"))
    best_scores = (
        matches.select(F.explode(F.array("a", "b")).alias("node"), "probability")
        .groupBy("node")
        .agg(F.max("probability").alias("match_probability"))
    )
    linked = stage(
        lookup_join(components, person_ids, "component")
        .join(best_scores, "node")
        .select(F.col("node").alias("account"), "person_id", "match_probability")
    )
    # Most people have one account, which is already resolved, so only linked accounts need a second
    # survivorship pass.
    person_votes = (
        votes.join(linked, "account")
        .groupBy("person_id", "field", "value")
        .agg(F.max("dated").alias("dated"), F.sum("rows").alias("rows"))
    )
    merged = _apply_survivorship(person_votes, "person_id")
    singletons = accounts.join(linked, "account", "left_anti").withColumn(
        "person_id", F.col("account")
    )
    return ResolutionResult(
        people=union_all([merged, singletons.select(merged.columns)]),
        accounts=union_all([linked, singletons.select("account", "person_id")]),
    )


def _standardize_records(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, today: date
) -> DataFrame:
    """Union the sources into a common schema, converting all "unknown" placeholders to null."""

    def null_if_unknown(label: Column) -> Column:
        return F.nullif(label, F.lit(codes.UNKNOWN))

    # The tilde sorts after letters and digits, so `person_id` prefers a real customer number.
    fallback_key = F.concat(F.lit("~"), F.md5(F.to_json(F.struct(*customers.columns))))
    crm = customers.select(
        F.coalesce(folded_customer_key(F.col("cst_key")), fallback_key).alias(
            "account"
        ),
        F.coalesce("cst_create_date", F.lit("0001-01-01").cast("date")).alias("dated"),
        F.col("cst_id").alias("source_id"),
        tidied(F.col("cst_firstname")).alias("first_name"),
        tidied(F.col("cst_lastname")).alias("last_name"),
        F.upper(tidied(F.col("cst_martial_status"))).alias("marital_status"),
        null_if_unknown(codes.erp_gender(tidied(F.col("cst_gndr")))).alias("gender"),
    )
    account = folded_customer_key(F.col("cid")).alias("account")
    is_valid_birthdate = (F.col("bdate") > PLACEHOLDER_BIRTHDATE) & (
        F.col("bdate") <= today
    )
    erp_demographics = demographics.select(
        account,
        F.when(is_valid_birthdate, F.col("bdate")).alias("birthdate"),
        null_if_unknown(codes.erp_gender(tidied(F.col("gen")))).alias("gender"),
    )
    country = tidied(F.col("cntry"))
    country_name = codes.lookup_label(F.translate(country, ".", ""), codes.COUNTRIES)
    erp_locations = locations.select(
        account, null_if_unknown(F.coalesce(country_name, country)).alias("country")
    )
    return union_all([crm, erp_demographics, erp_locations]).filter(
        F.isnotnull("account")
    )


def _count_field_votes(records: DataFrame) -> DataFrame:
    """Return the row count and latest date per account, field (including the key) and value."""
    values = [F.col(field).cast("string") for field in FIELDS]
    return (
        records.select("account", "dated", F.col("account").alias("key"), *values)
        .unpivot(["account", "dated"], ["key", *FIELDS], "field", "value")
        .filter(F.isnotnull("value"))
        .groupBy("account", "field", "value")
        .agg(F.max("dated").alias("dated"), F.count("*").alias("rows"))
    )


def _apply_survivorship(votes: DataFrame, group_key: str) -> DataFrame:
    """Return one row per account or person, with the surviving value of each field."""
    field = F.col("field")
    priority = F.struct("dated", "rows", "value")
    best_values = [
        F.max(F.when(field == name, priority))["value"].alias(name) for name in FIELDS
    ]
    conflicts = [F.when(F.count_if(field == name) > 1, name) for name in FIELDS]
    resolved = votes.groupBy(group_key).agg(
        *best_values,
        F.count_if(field == "key").alias("account_count"),
        F.sum(F.when(field == "key", F.col("rows"))).alias("source_rows"),
        F.concat_ws(",", *conflicts).alias("disputed"),
    )
    return resolved.withColumns(
        {
            "source_id": F.col("source_id").cast("long"),
            "birthdate": F.col("birthdate").cast("date"),
        }
    )


def _normalize_match_fields() -> Column:
    """Return a struct of an account's fields, normalized for matching."""
    text_fields = (*NAME_FIELDS, "country")
    cols = [
        letters_only(F.col(name)).alias(name) if name in text_fields else name
        for name in FIELDS
    ]
    return F.struct(*cols)


def _generate_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Return account pairs `a`, `b` with similar names and the same birth date or CRM ID, or with
    the same name and country.

    Exact matches are each paired with the smallest account in their group, which connects them all.
    If only name and country match, `rivals` counts the equally good candidates; otherwise it is 1.
    """
    group_cols = ["kind", "value", "name"]
    blocking_cols = ["birthdate", "source_id", "country"]
    name = F.nullif(F.concat_ws(" ", *NAME_FIELDS), F.lit("")).alias("name")
    entries = (
        accounts.select(
            "account", name, *(F.col(field).cast("string") for field in blocking_cols)
        )
        .unpivot(["account", "name"], blocking_cols, "kind", "value")
        .dropna()
    )
    is_strong_key = F.col("kind") != "country"
    groups = entries.groupBy(group_cols).agg(
        F.min("account").alias("a"), F.count("*").alias("accounts")
    )
    groups = stage(groups.filter(is_strong_key | (F.col("accounts") > 1)))

    exact = entries.withColumnRenamed("account", "b").join(
        groups.filter("accounts > 1"), group_cols
    )
    fuzzy = find_similar_pairs(groups.filter(is_strong_key), ["kind", "value"], "name")
    for side in "ab":
        account_lookup = groups.select(*group_cols, "a").toDF(
            "kind", "value", f"text_{side}", side
        )
        fuzzy = fuzzy.join(account_lookup, ["kind", "value", f"text_{side}"])
    pairs = union_all([exact, fuzzy]).filter(F.col("a") != F.col("b"))
    ambiguity = F.min(F.when(is_strong_key, 1).otherwise(F.col("accounts") - 1)).alias(
        "rivals"
    )
    return pairs.groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).agg(ambiguity)


def _score_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Return the candidate pairs with their match `probability`."""
    details = accounts.select("account", F.struct(*FIELDS).alias("details"))
    pairs = _generate_candidate_pairs(accounts)
    pairs = pairs.join(details.toDF("a", "left"), "a").join(
        details.toDF("b", "right"), "b"
    )
    pattern = F.array_append(
        _agreement_pattern(), F.round(F.log2("rivals")).cast("int")
    )
    pairs = stage(pairs.select("a", "b", pattern.alias("pattern")))

    # Pair each account with the next in hash order to sample about one random pair per account.
    num_accounts = accounts.count()
    key_hash = F.xxhash64("account")
    window = Window.partitionBy(
        F.pmod(key_hash, F.lit(num_accounts // 1000 + 1))
    ).orderBy(key_hash)
    random_pairs = details.select("details", F.lead("details").over(window)).toDF(
        "left", "right"
    )
    random_pairs = random_pairs.dropna().select(_agreement_pattern().alias("pattern"))

    pattern_counts = [
        {tuple(pattern): n for pattern, n in df.groupBy("pattern").count().collect()}
        for df in (pairs, random_pairs)
    ]
    model = linkage.MatchModel.fit(*pattern_counts, num_accounts, len(FIELDS))
    return pairs.select(
        "a", "b", model.probability(F.col("pattern")).alias("probability")
    )


def _agreement_pattern() -> Column:
    """Return an array of per-field agreement levels between the `left` and `right` structs."""

    def compare_field(field: str) -> Column:
        left = F.col(f"left.{field}")
        right = F.col(f"right.{field}")
        agreement = F.when(left == right, linkage.EQUAL)
        if field in NAME_FIELDS:
            agreement = agreement.when(
                F.levenshtein(left, right, MAX_EDITS) > 0, linkage.SIMILAR
            )
        return agreement.when(left != right, linkage.DIFFERENT).otherwise(
            linkage.UNKNOWN
        )

    return F.array(*map(compare_field, FIELDS))
