"""General-purpose column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def non_empty(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: ColumnLike) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def array_bisect_left(
    sorted_array: ColumnLike, value: Column, max_length: int
) -> Column:
    """Count the elements less than ``value`` by binary search of an ascending array of size at most ``max_length``."""

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << bit for bit in range(max_length.bit_length(), -1, -1)]),
        F.lit(0),
        search_step,
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
