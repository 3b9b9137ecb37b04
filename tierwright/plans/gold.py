"""Gold layer: a star schema with a sales fact and customer, product and date dimensions.

Each object is defined once, as a SQL template over named inputs. The same template produces either
a persistent catalog view over stored Silver tables or a DataFrame over any cleaned DataFrames.

Source keys are not unique, and Gold does not deduplicate them: multiple ERP rows for one customer
produce multiple dimension rows, and a sale fans out to every row it matches. Sales with an unknown
customer or product are dropped. The audits measure both effects.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache, cached_property
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    build_schema,
)
from tierwright.functions.codes import resolved_gender_sql
from tierwright.functions.dates import calendar_sql
from tierwright.functions.figures import FIGURES, FACT_PACKER, SALES_PACKER, UNUSUAL
from tierwright.functions.money import MONEY
from tierwright.operators.joins import TILE_ROWS, distinct_join, lookup_join, union_all
from tierwright.operators.ordering import numbered, row_number_sql, told_apart
from tierwright.plans import silver
from tierwright.session import map_concurrently

# Output columns of each Gold object, in order, mapped to their source expressions.
CUSTOMER_COLUMNS = {
    "source_customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "marital_status": "cst_marital_status",
    "gender": resolved_gender_sql("cst_gndr", "gen"),
    "birthdate": "bdate",
    "country": "cntry",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "source_product_id": "prd_id",
    "prd_key": "prd_key",
    "cat_id": "cat_id",
    "cat": "cat",
    "subcat": "subcat",
    "maintenance": "maintenance",
    "product_name": "prd_nm",
    "prd_cost": "prd_cost",
    "prd_line": "prd_line",
    "prd_start_dt": "prd_start_dt",
    "prd_end_dt": "prd_end_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "customer_key": "customer_key",
    "product_key": "product_key",
    # The date key is derived from the date, which avoids a join to the date dimension.
    "order_date_key": calendar_sql("sls_order_dt")["date_key"],
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sls_quantity": "sls_quantity",
    "sls_price": "sls_price",
    "sls_sales": "sls_sales",
}
FACT_SCHEMA = build_schema(
    order_number=StringType(),
    customer_key=LongType(),
    product_key=LongType(),
    order_date_key=IntegerType(),
    ship_date=DateType(),
    due_date=DateType(),
    sls_quantity=IntegerType(),
    sls_price=MONEY,
    sls_sales=MONEY,
)
WIDE_COLUMNS = {
    **FACT_COLUMNS,
    "order_date": "sls_order_dt",
    **{column: column for column in (*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)},
}
# These views expose all Gold data. `wide_sales` is a convenience view that saves two joins.
STAR_VIEWS = ("dim_customer", "dim_product", "dim_date", "fact_sales")
# Surrogate key for a customer or product with no matching dimension row. Real keys start at 1.
UNKNOWN_KEY = 0
# Silver join keys that may have duplicates on both sides of the join.
LOOKUP_KEYS = {
    LOCATIONS: "cid",
    CATEGORIES: "id",
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_key",
}
MAX_TILED_KEYS = 1024


@dataclass(frozen=True)
class Crowding:
    """Salting settings, with the `hashes` of skewed join keys such as a blank customer number.

    Spark balances joins by input size, so one task would produce a skewed key's much larger output.
    These keys are salted into `tiles` buckets, which spreads the work without changing the result.
    """

    hashes: Mapping[Feed, list[int]] = field(default_factory=dict)
    tiles: int = 1

    @classmethod
    def find(cls, read_silver: Callable[[Feed], DataFrame]) -> "Crowding":
        """Detect skew by counting the lookup keys in the Silver tables. Sales are not read."""
        key_dfs = [
            read_silver(feed).select(
                F.lit(feed.name).alias("feed"), F.xxhash64(key).alias("hash")
            )
            for feed, key in LOOKUP_KEYS.items()
        ]
        non_null_keys = union_all(key_dfs).filter(
            F.col("hash") != F.xxhash64(F.lit(None))
        )
        skewed_keys = (
            non_null_keys.groupBy("feed", "hash")
            .count()
            .filter(F.col("count") > TILE_ROWS)
        )
        hashes = {}
        for row in skewed_keys.orderBy(F.desc("count")).limit(MAX_TILED_KEYS).collect():
            hashes.setdefault(FEEDS[row.feed], []).append(row.hash)
        return cls(
            hashes,
            int(skewed_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

    def join(
        self,
        left: str,
        how: str,
        right: str,
        on: Sequence[str],
        feed: Feed,
        salt_by: str,
    ) -> str:
        """Build the join SQL, salting skewed keys on the left with a hash of `salt_by` columns."""
        left_key, right_key = on
        condition = f"AS {feed.name} ON {feed.name}.{right_key} = {left_key}"
        if feed not in self.hashes:
            return f"{left} {how} JOIN {right} {condition}"
        salt_col = f"_{feed.name}_tile"
        hashes_sql = ", ".join(map(str, self.hashes[feed]))
        left_buckets, right_buckets = (
            f"if(xxhash64({k}) IN ({hashes_sql}), {self.tiles}, 1)" for k in on
        )
        return f"""(
            SELECT /*+ REPARTITION({self.tiles}, {left_key}, {salt_col}) */ *,
                pmod(hash({salt_by}), {left_buckets}) AS {salt_col} FROM {left})
            {how} JOIN (SELECT *, explode(sequence(0, {right_buckets} - 1)) AS {salt_col}s FROM {right})
            {condition} AND {salt_col}s = {salt_col}"""


def _select_sql(columns: Mapping[str, str], source: str) -> str:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"SELECT {select_list} FROM {source}"


def _customer_sources_sql(crowding: Crowding) -> str:
    customers_sql = (
        "{customers} LEFT JOIN {demographics} AS person ON person.cid = cst_key"
    )
    return crowding.join(
        customers_sql,
        "LEFT",
        "{locations}",
        ("cst_key", "cid"),
        LOCATIONS,
        "bdate, gen",
    )


def _product_sources_sql(crowding: Crowding) -> str:
    join_keys = "cat_id", "id"
    return crowding.join(
        "{products}", "LEFT", "{categories}", join_keys, CATEGORIES, "prd_key"
    )


def _join_dimensions_sql(crowding: Crowding, sales_sql: str, *feeds: Feed) -> str:
    salt_by = "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt"
    dimensions = {
        CUSTOMERS: ("{dim_customer}", ("sls_cust_id", "source_customer_id")),
        PRODUCTS: ("{dim_product}", ("sls_prd_key", "prd_key")),
    }
    for feed in feeds:
        sales_sql = crowding.join(sales_sql, "INNER", *dimensions[feed], feed, salt_by)
    return sales_sql


def _unpack_columns(columns: Mapping[str, str]) -> dict[str, str]:
    unpack_exprs = SALES_PACKER.unpacked_sql()
    return {name: unpack_exprs.get(expr, expr) for name, expr in columns.items()}


def _fact_sql(crowding: Crowding) -> str:
    """Build the fact SQL over packed sales, joining products first to drop the string key early."""
    pack_exprs = SALES_PACKER.packed_sql()
    names = (
        UNUSUAL,
        "sls_ord_num",
        "sls_prd_key",
        FIGURES,
        "sls_order_dt",
        "sls_cust_id",
    )
    sales_sql = _select_sql(
        {name: pack_exprs.get(name, name) for name in names}, "{sales}"
    )
    joined_sql = _join_dimensions_sql(crowding, f"({sales_sql})", PRODUCTS, CUSTOMERS)
    return _select_sql(_unpack_columns(FACT_COLUMNS), joined_sql)


def build_view_queries(crowding: Crowding) -> dict[str, str]:
    """Return each view's SQL. Placeholders name a feed (its Silver table) or an earlier view.

    Surrogate keys are row numbers ordered by source ID, with the other columns as tiebreakers.
    There are no broadcast hints, since both dimensions grow with the data. AQE broadcasts a
    dimension that turns out small, and otherwise splits skewed customer and product partitions.
    """
    sales_sql = _join_dimensions_sql(crowding, "{sales}", CUSTOMERS, PRODUCTS)
    dates_sql = (
        "(SELECT DISTINCT sls_order_dt FROM {sales} WHERE sls_order_dt IS NOT NULL)"
    )
    return {
        "dim_customer": row_number_sql(
            _customer_sources_sql(crowding), CUSTOMER_COLUMNS, "customer_key"
        ),
        "dim_product": row_number_sql(
            _product_sources_sql(crowding), PRODUCT_COLUMNS, "product_key"
        ),
        "dim_date": _select_sql(
            {"full_date": "sls_order_dt", **calendar_sql("sls_order_dt")}, dates_sql
        ),
        "fact_sales": _fact_sql(crowding),
        "wide_sales": _select_sql(WIDE_COLUMNS, sales_sql),
    }


VIEWS = build_view_queries(Crowding())


def build_fact_rows(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build fact rows by joining Silver sales to the given dimensions."""
    inputs = {"sales": sales, "dim_customer": dim_customer, "dim_product": dim_product}
    return sales.sparkSession.sql(VIEWS["fact_sales"], **inputs)


def denormalize_fact(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the fact to both dimensions by surrogate key, keeping it packed during the joins."""
    columns = list(
        dict.fromkeys([*fact.columns, *customers.columns, *products.columns])
    )
    sales = FACT_PACKER.arranged(
        FACT_PACKER.packed(fact).join(customers, "customer_key")
    )
    return FACT_PACKER.unpacked(sales.join(products, "product_key"), columns)


class Star:
    """The Gold star schema as DataFrames, built from what `read_silver` returns for each feed.

    Each dimension is staged on first use, so its joins run only once and Spark knows its actual
    size when planning the join to sales. Staged data remains until the application ends, unless it
    is written to a `scratch` folder that the caller cleans up.

    Reports that count customers without exposing their keys can disable `ordered_customers`. The
    keys are then unique but arbitrary, which avoids sorting the largest dimension.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_silver: Callable[[Feed], DataFrame],
        ordered_customers: bool = True,
        scratch: str | None = None,
        crowding: Crowding = Crowding(),
    ):
        self.spark = spark
        self.silver = cache(read_silver)
        self.ordered_customers = ordered_customers
        self.scratch = scratch
        self.crowding = crowding

    @classmethod
    def over_raw(
        cls, spark: SparkSession, read_raw: Callable[[Feed], DataFrame], today: date
    ) -> "Star":
        """Build the star schema from raw tables, applying Silver cleaning on read."""
        return cls(spark, lambda feed: silver.clean(feed, read_raw(feed), today))

    @cached_property
    def dim_customer(self) -> DataFrame:
        """CRM customers with their ERP birth date and country, which are null when unmatched."""
        add_surrogate_key = numbered if self.ordered_customers else told_apart
        df = self._run(
            _select_sql(CUSTOMER_COLUMNS, _customer_sources_sql(self.crowding))
        )
        return add_surrogate_key(df, "customer_key", self.scratch)

    @cached_property
    def dim_product(self) -> DataFrame:
        """The latest version of each product, even if end-dated, with its category details."""
        df = self._run(
            _select_sql(PRODUCT_COLUMNS, _product_sources_sql(self.crowding))
        )
        return numbered(df, "product_key", self.scratch)

    def dimensions(self) -> list[DataFrame]:
        """Return `dim_customer` and `dim_product`, staging them concurrently if needed."""
        return map_concurrently(
            self.spark, self._input, ["dim_customer", "dim_product"]
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        """Calendar attributes for each distinct order date."""
        return self._run(VIEWS["dim_date"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        """Sales with surrogate keys instead of natural keys. Undated sales have a null date key."""
        return self._run(build_view_queries(self.crowding)["fact_sales"])

    @cached_property
    def balanced_fact(self) -> DataFrame:
        """The sales fact with exactly one row per sale, so its totals reconcile with Silver.

        Each sale gets the lowest matching surrogate key, or `UNKNOWN_KEY` if there is no match.
        """
        customers, products = self.dimensions()
        sales = self.silver(SALES)
        for dimension, natural_key, join_key, surrogate_key in (
            (customers, "source_customer_id", "sls_cust_id", "customer_key"),
            (products, "prd_key", "sls_prd_key", "product_key"),
        ):
            key_lookup = (
                dimension.groupBy(natural_key)
                .agg(F.min(surrogate_key))
                .toDF(join_key, surrogate_key)
            )
            sales = lookup_join(sales, key_lookup, join_key, "left").fillna(
                {surrogate_key: UNKNOWN_KEY}
            )
        return sales.select(
            [F.expr(expr).alias(name) for name, expr in FACT_COLUMNS.items()]
        )

    @cached_property
    def wide_sales(self) -> DataFrame:
        """The denormalized fact, with `order_date` and all customer and product columns.

        The surrogate key lookups also supply the dimension columns, so reports need no extra joins.
        Unused columns are pruned.
        """
        return self._run(build_view_queries(self.crowding)["wide_sales"])

    def widened(self, packed_sales: DataFrame) -> DataFrame:
        """Build `wide_sales` from packed, possibly duplicate rows, for queries on all measures."""
        customers, products = self.dimensions()
        sales = distinct_join(
            packed_sales, customers, ("sls_cust_id", "source_customer_id")
        )
        columns = [
            F.expr(expr).alias(name)
            for name, expr in _unpack_columns(WIDE_COLUMNS).items()
        ]
        return sales.join(products, F.col("sls_prd_key") == F.col("prd_key")).select(
            columns
        )

    @cached_property
    def dated_sales(self) -> DataFrame:
        """The rows of `wide_sales` that have an order date."""
        return self.wide_sales.filter(F.col("order_date").isNotNull())

    def _run(self, query: str) -> DataFrame:
        names = [name for _, name, _, _ in Formatter().parse(query) if name]
        inputs = map_concurrently(self.spark, self._input, names)
        return self.spark.sql(query, **dict(zip(names, inputs)))

    def _input(self, name: str) -> DataFrame:
        return self.silver(FEEDS[name]) if name in FEEDS else getattr(self, name)
