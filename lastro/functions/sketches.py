"""HyperLogLog sketches for approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets: at most 16 KB, with a standard error under 1%.
_BUCKET_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _BUCKET_BITS
    )


def estimate_distinct_count(column: str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(column))


def estimate_union_count(sketch: str | Column) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
