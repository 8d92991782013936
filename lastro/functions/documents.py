"""Column expressions for the nested arrays of a lifecycle document. Null arrays are treated as empty.

They select individual struct fields where possible, so nested column pruning skips the long reason strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.money import Amount, sum_amount_array
from lastro.schema import OPERATIONS, EVENT_TYPE, OperationType


def listed(kind: OperationType, field: str) -> Column:
    """Extract one field from every entry in an operation type's array."""
    return F.coalesce(F.col(kind.entries)[field], F.array())


def listed_count(kind: OperationType) -> Column:
    return F.array_size(listed(kind, kind.amount))


def listed_total(kind: OperationType) -> Amount:
    return sum_amount_array(listed(kind, kind.amount))


def combined_operations() -> Column:
    """Concatenate both operation arrays under a common schema, adding each entry's type and ``entry_no``."""

    def normalize_entries(kind: OperationType) -> Column:
        def to_common_schema(entry: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias(EVENT_TYPE),
                (index + 1).alias("entry_no"),
                entry[kind.identifier].alias("operation_id"),
                entry[kind.date].alias("operation_date"),
                entry[kind.amount].alias("amount"),
                (
                    entry["motivo"]
                    if "motivo" in kind.remarks
                    else F.lit(None).cast("string")
                ).alias("motivo"),
            )

        return F.coalesce(F.transform(kind.entries, to_common_schema), F.array())

    return F.concat(*map(normalize_entries, OPERATIONS))
