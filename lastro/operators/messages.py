"""Serialize events as keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.events import event_topic
from lastro.schema import RECEIVABLE_ID


def to_sparse_json(fields: Sequence[str | Column]) -> Column:
    """Serialize ``fields`` as a single-line JSON object, omitting nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def message_columns(fields: Sequence[str | Column]) -> list[Column]:
    """Return the ``topic`` (by event type), ``record_key`` (the receivable id) and ``payload`` columns."""
    return [
        event_topic().alias("topic"),
        F.col(RECEIVABLE_ID).alias("record_key"),
        to_sparse_json(fields).alias("payload"),
    ]
