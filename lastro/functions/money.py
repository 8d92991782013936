"""Column expressions for monetary amounts, which are represented as doubles but summed as decimals.

Floating-point sums are order-dependent and lose cents over billions of rows. A decimal scale of 12
preserves sub-cent amounts until the final rounding. Doubles that would overflow the decimal type
have no cent precision anyway, so they are summed separately as doubles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lastro.functions.columns import ColumnLike, as_column

TOLERANCE = Decimal("0.01")
HALF_CENT = 0.005

_AMOUNT_TYPE = "decimal(28,12)"
# Two digits below the maximum precision, so subtracting two totals from a third stays exact.
_TOTAL_TYPE = "decimal(36,12)"
_CENTS_TYPE = "decimal(26,2)"
CENTS_TOTAL_TYPE = "decimal(36,2)"
# Scaling by a power of two is lossless and keeps intermediate sums from overflowing.
_OVERFLOW_SCALE = 2.0**64


@dataclass(frozen=True)
class Amount:
    """An amount of any magnitude: the decimal ``fine`` plus ``vast``, a scaled double for overflow (usually 0)."""

    fine: Column
    vast: Column

    @classmethod
    def held_in(cls, column: ColumnLike) -> "Amount":
        """Read an amount from a struct column created by ``alias``."""
        return cls(as_column(column)["fine"], as_column(column)["vast"])

    def alias(self, name: str) -> Column:
        return F.struct(self.fine.alias("fine"), self.vast.alias("vast")).alias(name)

    def cast(self, decimal_type: str) -> "Amount":
        return Amount(self.fine.cast(decimal_type), self.vast)

    def each(self, transform: Callable[[Column], Column]) -> "Amount":
        return Amount(transform(self.fine), transform(self.vast))

    def only_if(self, condition: Column) -> "Amount":
        """Return the amount where the condition is true, and 0 otherwise."""
        return self.each(lambda component: F.when(condition, component).otherwise(0))

    def as_double(self) -> Column:
        return self.fine.cast("double") + self.vast * _OVERFLOW_SCALE

    def __add__(self, other: "Amount") -> "Amount":
        return Amount(self.fine + other.fine, self.vast + other.vast)

    def __sub__(self, other: "Amount") -> "Amount":
        return Amount(self.fine - other.fine, self.vast - other.vast)


def _as_amount(amount: Amount | str) -> Amount:
    return Amount.held_in(amount) if isinstance(amount, str) else amount


def _split_overflow(amount: ColumnLike, decimal_type: str, threshold: float) -> Amount:
    amount = as_column(amount)
    decimal_component = F.when(
        F.abs(amount) < threshold, amount.cast(decimal_type)
    ).otherwise(0)
    return Amount(
        decimal_component,
        F.when(F.abs(amount) >= threshold, amount / _OVERFLOW_SCALE).otherwise(0.0),
    )


def exact(amount: ColumnLike) -> Amount:
    """Convert a double to an ``Amount``, treating null as 0."""
    return _split_overflow(amount, _AMOUNT_TYPE, 1e16)


def to_rounded_amount(amount: ColumnLike) -> Amount:
    """Convert a double to an ``Amount`` rounded half-up to cents, treating null as 0."""
    return _split_overflow(amount, _CENTS_TYPE, 1e24)


def total(amount: Amount | str, window: WindowSpec | None = None) -> Amount:
    """Sum amounts over a group or window, returning 0 for empty input."""
    summed = _as_amount(amount).each(
        lambda component: F.sum(component).over(window) if window else F.sum(component)
    )
    return summed.each(lambda component: F.coalesce(component, F.lit(0))).cast(
        _TOTAL_TYPE
    )


def sum_amount_array(amounts: ColumnLike) -> Amount:
    """Return the exact sum of an array of doubles."""
    return Amount(
        F.aggregate(
            amounts,
            F.lit(0).cast(_TOTAL_TYPE),
            lambda acc, amount: (acc + exact(amount).fine).cast(_TOTAL_TYPE),
        ),
        F.aggregate(amounts, F.lit(0.0), lambda acc, amount: acc + exact(amount).vast),
    )


def round_to_cents(amount: Amount | str) -> Column:
    """Round an amount half-up to cents and return it as a double."""
    amount = _as_amount(amount)
    return Amount(F.round(amount.fine, 2), amount.vast).as_double()


def sum_to_cents(amount: ColumnLike) -> Column:
    """Return the exact sum of a double column, rounded to cents."""
    return round_to_cents(total(exact(amount)))


def amounts_differ(
    left: Amount, right: Amount, tolerance: Decimal = TOLERANCE
) -> Column:
    """Return whether two amounts differ by more than the tolerance."""
    diff = left - right
    differs_as_double = F.abs(diff.as_double()) > float(tolerance)
    return F.when(diff.vast == 0, F.abs(diff.fine) > F.lit(tolerance)).otherwise(
        differs_as_double
    )


def finite_or_null(number: Column) -> Column:
    """Return the double if it is finite, otherwise null (for example, after overflow)."""
    return F.when(F.abs(number) < float("inf"), number)


def try_parse_amount(text: ColumnLike) -> Column:
    """Parse a string as a finite double with '.' as the decimal separator; return null if invalid."""
    text = as_column(text)
    is_number = text.rlike(r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z")
    return F.when(is_number, finite_or_null(text.try_cast("double")))


def parse_stored_amount(text: ColumnLike) -> Column:
    """Parse an amount stored as a string. Nulls stay null and invalid values become 0."""
    text = as_column(text)
    return F.when(text.isNotNull(), F.coalesce(try_parse_amount(text), F.lit(0.0)))


def parse_stored_code(text: ColumnLike) -> Column:
    """Parse a code stored as a string; return null unless it is a 32-bit integer literal."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
