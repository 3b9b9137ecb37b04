"""Reference SQL definitions of job results, independent of the Spark implementation.

Each package has a `sql` directory with one DuckDB query per result. Tests compare job output with
these queries, and analysts can run them on the same Parquet tables to verify a metric.

A query can reference another by file name, as if it were a table. `loaded_<name>` is the same query
over the raw tables with all delivered rows appended. Likewise `late_<name>` runs over the delivered
rows only, `withdrawn_<name>` with one delivery excluded, and `erased_<name>` after an erasure.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN)\s+(\w+)")
_VARIANTS = ("loaded", "late", "withdrawn", "erased")


def has_definition(name: str) -> bool:
    """Return whether the result has a SQL definition. Estimates and trained models have none."""
    variant, _, base_name = name.partition("_")
    return name in _load_sql_files() or (
        variant in _VARIANTS and base_name in _load_sql_files()
    )


def get_definition(name: str) -> str:
    """Build a self-contained query over the raw tables for `name`, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_files().get(cte_name) or _build_variant_sql(
            *cte_name.split("_", 1)
        )
        for _, source in _TABLE_REFERENCE_PATTERN.findall(sql):
            if has_definition(source) and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{sql}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def _build_variant_sql(variant: str, base_name: str) -> str:
    def rewrite_reference(match: re.Match) -> str:
        keyword, source = match.groups()
        is_table = (
            source in _load_sql_files() or f"{variant}_{source}" in _load_sql_files()
        )
        return f"{keyword} {variant}_{source}" if is_table else match.group()

    return _TABLE_REFERENCE_PATTERN.sub(rewrite_reference, _load_sql_files()[base_name])
