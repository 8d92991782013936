"""Skew-resistant many-to-one joins that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.session import get_conf_bytes, materialize, materialize_and_measure

ROWS_PER_SALT = 100_000

# Any key ranked below this limit accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 100


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    nested_cols = [
        F.to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "struct", "map"))
    ]
    byte_lengths = [
        F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
        for value in variable_width_cols + nested_cols
    ]
    return sum(byte_lengths, F.lit(16 * len(df.columns)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    The lookup is materialized once and its size is estimated. If it fits the session's broadcast
    threshold, it is broadcast and ``df`` is not shuffled; otherwise the join is salted.
    ``how`` is inner, left, left_semi or left_anti.
    """
    lookup_df, size_bytes = materialize_and_measure(
        lookup_df, F.sum(_estimate_row_bytes(lookup_df))
    )
    if size_bytes <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, salt_cols, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys with a hash of ``salt_cols``.

    If ``salt_cols`` is empty, the source partition id is hashed instead, which also distributes
    identical rows. Lookup rows are replicated only for hot keys, once per salt. Hot keys are
    detected by sampling, which affects partitioning but not the result.
    """
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    hot_keys = materialize(
        df.select(join_key)
        .sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(join_key).alias("_hot"))
        .agg(F.ceil(F.count("*") / (sample_fraction * rows_per_salt)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            F.broadcast(hot_keys), F.xxhash64(join_key) == F.col("_hot"), "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(
        df, F.pmod(F.xxhash64(*salt_cols or [F.spark_partition_id()]), num_salts)
    )
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")
