"""Lossless bit-packing of sales lines that reduces shuffle size by about a third.

Quantity, price and the ship and due date offsets are packed into one bigint, `_figures`, and the
sales amount is derived from them. Rows that cannot be packed (e.g. a fractional price, a large
quantity or a mismatched amount) store these five values in the fallback struct `_unusual`, which
is null for all other rows.

The keys and the order date remain regular columns for use in joins, filters and storage layouts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierwright.functions.money import MONEY

UNUSUAL, FIGURES = PACKED = ("_unusual", "_figures")
# (bit offset, mask) for quantity, days until due, days until shipped, and price. All ones encodes
# null. The fields occupy the high bits so that they are adjacent to the bytes of the order date.
_BIT_FIELDS = ((24, 2**6 - 1), (30, 2**7 - 1), (37, 2**7 - 1), (44, 2**20 - 1))


@dataclass(frozen=True)
class BitPacker:
    """Packs and unpacks rows with the given date columns. `date_sql` converts `day` to a date."""

    day: str
    due: str
    ship: str
    date_sql: str

    def packed_sql(self) -> dict[str, str]:
        """Return the SQL expressions for the two packed columns."""
        day_offsets = (
            f"(unix_date({name}) - {self._origin})" for name in (self.due, self.ship)
        )
        values = "bigint(sls_quantity)", *day_offsets, "bigint(sls_price)"
        checks = [
            "sls_price <=> bigint(sls_price)",
            "sls_sales <=> sls_quantity * sls_price",
        ]
        encoded = []
        for value, (offset, mask) in zip(values, _BIT_FIELDS):
            checks.append(f"pmod({value}, {mask}) <=> {value}")
            encoded.append(
                f"shiftleft(coalesce(pmod({value}, {mask}), {mask}), {offset})"
            )
        fallback = f"if({' AND '.join(checks)}, NULL, struct({', '.join(self.unpacked_sql())}))"
        return {UNUSUAL: fallback, FIGURES: " | ".join(encoded)}

    def unpacked_sql(self) -> dict[str, str]:
        """Return the SQL expressions that restore the five original columns."""
        quantity, due, ship, price = (
            f"nullif(shiftright({FIGURES}, {offset}) & {mask}, {mask})"
            for offset, mask in _BIT_FIELDS
        )
        decoded = {
            self.ship: f"date_from_unix_date(int({self._origin} + {ship}))",
            self.due: f"date_from_unix_date(int({self._origin} + {due}))",
            "sls_quantity": f"int({quantity})",
            "sls_price": f"CAST({price} AS {MONEY.simpleString()})",
            "sls_sales": f"CAST({quantity} * {price} AS {MONEY.simpleString()})",
        }
        return {
            name: f"if({UNUSUAL} IS NULL, {decoded[name]}, {UNUSUAL}.{name})"
            for name in decoded
        }

    def packed(self, df: DataFrame) -> DataFrame:
        """Pack the rows. Two packed rows are equal if and only if the original rows are."""
        packed_exprs = (f"{sql} AS {name}" for name, sql in self.packed_sql().items())
        return self.arranged(
            df.selectExpr("*", *packed_exprs).drop(*self.unpacked_sql())
        )

    def unpacked(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select `columns` from packed rows, restoring their original values."""
        unpacked_exprs = {
            name: f"{sql} AS {name}" for name, sql in self.unpacked_sql().items()
        }
        return df.selectExpr(
            *(unpacked_exprs.get(name, f"`{name}`") for name in columns)
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Group the string and numeric columns of packed rows by type to improve compression."""
        string_cols = (name for name, dtype in df.dtypes if dtype == "string")
        return df.select(
            *dict.fromkeys([UNUSUAL, *string_cols, FIGURES, self.day, *df.columns])
        )

    @property
    def _origin(self) -> str:
        return f"coalesce(unix_date({self.date_sql}), 0L)"


SALES_PACKER = BitPacker("sls_order_dt", "sls_due_dt", "sls_ship_dt", "sls_order_dt")
FACT_PACKER = BitPacker(
    "order_date_key",
    "due_date",
    "ship_date",
    "date(try_make_timestamp_ntz(int(order_date_key div 10000), int(order_date_key div 100 % 100),"
    " order_date_key % 100, 0, 0, 0))",
)
