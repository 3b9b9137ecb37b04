"""Storage for cleaned sales, partitioned by order month and sorted by order date.

Duplicates share an order date, so a merge scans only the batch's date range and is append-only. For
the same reason, a single shuffle both clusters the rows by date and co-locates duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tierwright.feeds import SALES, build_schema
from tierwright.functions.dates import day_literal
from tierwright.functions.figures import SALES_PACKER, PACKED
from tierwright.operators.joins import bloom_prefilter, union_all
from tierwright.operators.ranking import first_per_key
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.scratch import COMPRESSION_CODEC, stage, temporary_folder

MONTH = "order_month"
MONTH_SQL = "trunc(sls_order_dt, 'month')"
_SORT_COLUMNS = ("sls_order_dt", "sls_ord_num", "sls_prd_key", "sls_cust_id")


class MonthlySales:
    """A journal table of deduplicated sales lines. `schema` must include the Silver columns."""

    def __init__(self, journal: Journal, table: str, schema: StructType):
        self.journal = journal
        self.table = table
        self.schema = build_schema(schema, **{MONTH: DateType()})

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with the deduplicated rows of `df`."""
        self._commit(
            label,
            _deduplicate_lines(df.withColumn(MONTH, F.expr(MONTH_SQL))),
            replace=True,
        )

    def merge(self, label: str, batch_df: DataFrame) -> None:
        """Append the batch's distinct rows that are not already in the table, as a single part.

        Existing parts are compacted first, so the new part stays separate until the next merge.
        """
        if not self.journal.parts(self.table):
            self.replace(label, batch_df)
            return
        self.journal.compact(
            self.table, self.schema, lambda df: _sorted(_repartition_by_day(df)), MONTH
        )
        with temporary_folder(self.journal.spark) as scratch:
            batch_df = stage(
                batch_df.withColumn(MONTH, F.expr(MONTH_SQL)),
                scratch,
                compression=COMPRESSION_CODEC,
            )
            existing_df = self.journal.read(self.table, self.schema).filter(
                _date_pruning_filter(batch_df)
            )
            self._commit(label, _find_new_lines(batch_df, existing_df), replace=False)

    def _commit(self, label: str, df: DataFrame, replace: bool) -> None:
        self.journal.commit(label, TableWrite(self.table, _sorted(df), replace, MONTH))


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Range-partition so small months produce few files and large months or days span tasks."""
    return df.repartitionByRange(*_SORT_COLUMNS)


def _sorted(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(MONTH, *_SORT_COLUMNS)


def _deduplicate_lines(df: DataFrame, tiebreaker: Column | str = MONTH) -> DataFrame:
    """Deduplicate sales lines, reusing the sort already required for the output files."""
    partitioned_df = _repartition_by_day(
        SALES_PACKER.packed(df.drop(MONTH))
    ).withColumn(MONTH, F.expr(MONTH_SQL))
    deduplicated_df = first_per_key(
        partitioned_df, [MONTH, *_SORT_COLUMNS, *PACKED], [tiebreaker]
    )
    return SALES_PACKER.unpacked(deduplicated_df, df.columns)


def _find_new_lines(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct batch rows not yet stored, shuffling only existing rows that may match."""
    candidates_df = bloom_prefilter(
        existing_df.select(MONTH, *SALES.columns), batch_df.select(SALES.columns)
    )
    combined_df = union_all(
        [batch_df, candidates_df.withColumn("_stored", F.lit(True))]
    )
    return (
        _deduplicate_lines(combined_df, F.desc("_stored"))
        .filter(F.isnull("_stored"))
        .drop("_stored")
    )


def _date_pruning_filter(batch_df: DataFrame) -> Column:
    """Build a filter on the batch's months and date range. The month count bounds its size."""
    order_date = F.col("sls_order_dt")
    month = F.col(MONTH)
    bounds = batch_df.groupBy(month).agg(F.min(order_date), F.max(order_date)).collect()
    non_null_bounds = [row for row in bounds if row[MONTH]]
    predicate = (
        month.isNull() & order_date.isNull()
        if len(non_null_bounds) < len(bounds)
        else F.lit(False)
    )
    if non_null_bounds:
        months, min_dates, max_dates = zip(*non_null_bounds)
        in_date_range = order_date.between(
            day_literal(min(min_dates)), day_literal(max(max_dates))
        )
        predicate |= month.isin(*map(day_literal, months)) & in_date_range
    return predicate
