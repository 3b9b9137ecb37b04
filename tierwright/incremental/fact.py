"""An append-only sales fact table with stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tierwright.audits.matching import find_orphan_candidates, flag_missing_dimensions
from tierwright.feeds import SALES, build_schema
from tierwright.incremental.deliveries import Batch
from tierwright.incremental.keys import SurrogateKeyTable
from tierwright.incremental.newest import LatestVersionTable
from tierwright.incremental.sales import SalesLines
from tierwright.operators.joins import bloom_prefilter, union_all
from tierwright.plans import gold, silver
from tierwright.session import run_concurrently
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.scratch import COMPRESSION_CODEC, stage, temporary_folder


class StableFact:
    """Stores fact rows with their `posted_on` date, and sales awaiting late-arriving dimensions.

    A sale is posted once, as soon as both its customer and its product exist, with one row for
    each customer and product pair it matches at that time. Posted rows are immutable.
    """

    FACT = "fact_sales"
    WAITING = "waiting"
    SCHEMA = build_schema(gold.FACT_SCHEMA, posted_on=DateType())

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.journal = Journal(spark, f"{folder}/fact")
        self.lines = SalesLines(spark, f"{folder}/sales")
        entities = silver.CUSTOMER, silver.PRODUCT
        self.versions = [
            LatestVersionTable(spark, f"{folder}/{e.feed.name}", e) for e in entities
        ]
        self.keys = [
            SurrogateKeyTable(spark, f"{folder}/keys_of_{e.feed.name}", e)
            for e in entities
        ]

    def read(self) -> DataFrame:
        return self.journal.read(self.FACT, self.SCHEMA)

    def waiting(self) -> DataFrame:
        return self.journal.read(self.WAITING, silver.SCHEMAS[SALES])

    def apply(self, sales: Batch, customers: Batch, products: Batch) -> None:
        """Apply one delivery. After a failure, retry the same delivery before applying the next."""
        if self.journal.has(sales.label):
            return
        steps = [partial(self.lines.merge, sales)]
        for versions, keys, batch in zip(
            self.versions, self.keys, (customers, products)
        ):
            steps += [partial(versions.merge, batch), partial(keys.assign, batch)]
        run_concurrently(self.spark, *steps)
        self.journal.compact(self.FACT, self.SCHEMA)

        new_sales = self.lines.added_by(sales)
        pending = self.waiting()
        unposted = pending.unionByName(new_sales)
        lookup_ids = unposted.selectExpr("sls_cust_id AS cst_id"), unposted.selectExpr(
            "sls_prd_key AS prd_key"
        )
        with temporary_folder(self.spark) as scratch:
            lookups = zip(self.versions, self.keys, lookup_ids)
            dims = run_concurrently(
                self.spark,
                *(partial(_lookup_surrogate_keys, *args, scratch) for args in lookups),
            )
            dim_customer, dim_product = dims
            orphan_candidates = find_orphan_candidates(new_sales, *dims, scratch)
            to_check = union_all(
                [pending.withColumn("waited", F.lit(True)), orphan_candidates]
            )
            checked = stage(
                flag_missing_dimensions(to_check, *dims),
                scratch,
                compression=COMPRESSION_CODEC,
            )
            released = checked.filter(F.col("waited") & F.isnull("missing")).select(
                new_sales.columns
            )
            # The dimension joins drop new sales whose customer or product has not arrived yet.
            fact_rows = gold.build_fact_rows(
                new_sales.unionByName(released),
                dim_customer.selectExpr(
                    "surrogate_key customer_key", "cst_id source_customer_id"
                ),
                dim_product.selectExpr("surrogate_key product_key", "prd_key"),
            )
            self.journal.commit(
                sales.label,
                TableWrite(
                    self.FACT, fact_rows.withColumn("posted_on", sales.day_column)
                ),
                TableWrite(
                    self.WAITING,
                    checked.dropna(subset="missing").drop("waited"),
                    replace=True,
                ),
            )


def _lookup_surrogate_keys(
    versions: LatestVersionTable,
    keys: SurrogateKeyTable,
    asked: DataFrame,
    scratch: str,
) -> DataFrame:
    """Look up the `surrogate_key` of current rows whose ID is in `asked`. May return extra rows."""
    # Force a sort-merge join: the key map compresses so well that Spark would otherwise broadcast
    # all of it on every delivery.
    current = bloom_prefilter(versions.read(), asked).hint("merge")
    joined = current.join(keys.read(), F.col(keys.entity.key) == F.col("natural_key"))
    return stage(joined.select("surrogate_key", *asked.columns), scratch)
