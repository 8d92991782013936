"""Running aggregates that stay parallel for skewed keys or a global ordering.

A plain window sorts all rows of a key in one task. Here, a key with more rows than an average
partition is split into ordered blocks at sampled range boundaries. Rows are shuffled once, by key and
block, and each block is offset by the totals of the preceding blocks (a two-level parallel prefix scan).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.columns import as_column, array_bisect_left
from lastro.session import materialize_and_measure

_SAMPLED_ROWS_PER_BLOCK = 20


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    sums_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named running sums and maxima per key. All include the current row except ``sums_before``.

    ``order_by`` sorts ascending with nulls first and must define a total order within each key. If
    ``keys`` is empty, the aggregates run over the whole table. Null values are ignored.
    """
    agg_specs = {
        **{name: (F.sum, value, 0) for name, value in (sums or {}).items()},
        **{name: (F.max, value, 0) for name, value in (maxima or {}).items()},
        **{name: (F.sum, value, -1) for name, value in (sums_before or {}).items()},
    }

    def build_window_aggs(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return {
            name: agg_func(value).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for name, (agg_func, value, frame_end) in agg_specs.items()
        }

    group_key = F.struct(*keys) if keys else F.lit(0)
    sort_key = F.struct(
        *[as_column(column).alias(f"_{i}") for i, column in enumerate(order_by)]
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df, row_count = materialize_and_measure(df, F.count("*"))
    sample_df = df.sample(
        min(1.0, _SAMPLED_ROWS_PER_BLOCK * num_partitions / max(row_count, 1)), seed=0
    )
    boundaries, max_boundaries = materialize_and_measure(
        _cuts(sample_df, group_key, sort_key), F.max(F.size("_cuts"))
    )
    if not max_boundaries:
        return df.withColumns(build_window_aggs(*keys))

    # There is roughly one boundary per shuffle partition, which bounds the size of both broadcasts.
    if keys:
        with_boundaries_df = df.join(
            F.broadcast(boundaries), group_key == F.col("_key"), "left"
        )
    else:
        with_boundaries_df = df.withColumn("_cuts", boundaries.select("_cuts").scalar())
    block_id = F.when(
        F.col("_cuts").isNotNull(), array_bisect_left("_cuts", sort_key, max_boundaries)
    )
    with_block_df = with_boundaries_df.select(*df.columns, block_id.alias("_block"))
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_into")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        agg_func(name).over(preceding_window).alias(name)
        for name, (agg_func, _, _) in agg_specs.items()
    ]
    block_offsets = (
        with_block_df.filter(F.col("_block").isNotNull())
        .groupBy(group_key.alias("_key"), F.col("_block").alias("_into"))
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value, _) in agg_specs.items()
            ]
        )
        .select("_key", "_into", F.struct(*offset_cols).alias("_carry"))
    )

    def apply_offset(name: str) -> Column:
        local_value = F.col(name)
        offset = F.col(f"_carry.{name}")
        if agg_specs[name][0] is F.max:
            return F.greatest(local_value, offset).alias(name)
        return F.coalesce(local_value + offset, local_value, offset).alias(name)

    join_condition = (F.col("_block") == F.col("_into")) & (group_key == F.col("_key"))
    return (
        with_block_df.withColumns(build_window_aggs(*keys, "_block"))
        .join(F.broadcast(block_offsets), join_condition, "left")
        .select(*df.columns, *map(apply_offset, agg_specs))
    )


def _cuts(sample_df: DataFrame, group_key: Column, sort_key: Column) -> DataFrame:
    """Return the sorted upper bounds of the blocks for each key that has enough sampled rows."""
    sorted_values = F.sort_array(F.collect_list(sort_key))
    upper_bounds = F.filter(
        sorted_values, lambda _, i: (i > 0) & (i % _SAMPLED_ROWS_PER_BLOCK == 0)
    )
    return (
        sample_df.groupBy(group_key.alias("_key"))
        .agg(upper_bounds.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
