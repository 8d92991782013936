"""Holdout splits and size-bounded sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.llm.corpus import select_id_and_text, settle, text_key

MAX_EXAMPLES = 8000
MAX_EXAMPLE_BYTES = 32 << 20


class LabelledExamples(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def held_out(num_folds: int) -> Column:
    """Return the holdout predicate: ``doc_id`` is null or its string CRC-32 is a multiple of ``num_folds``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> LabelledExamples:
    """Sample up to ``max_examples`` untruncated texts with binary labels, totalling at most ``max_bytes``.

    Sampling is hash-based and therefore deterministic. Null ids and labels are ignored. Identical
    texts are deduplicated into one example, which is labelled 1 if any duplicate is.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(label_column).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(
            select_id_and_text(docs).select("doc_id").distinct().hint("merge"), "doc_id"
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_texts = settle(
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes)
        .groupBy(text_key())
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
    )
    keys_within_budget = (
        labelled_texts.select("text_key", F.octet_length("text").alias("size"))
        .orderBy("text_key")
        .limit(max_examples)
        .withColumn("so_far", F.sum("size").over(Window.orderBy("text_key")))
        .filter(F.col("so_far") <= max_bytes)
    )
    sample = (
        labelled_texts.join(F.broadcast(keys_within_budget), "text_key", "left_semi")
        .toArrow()
        .sort_by("text_key")
    )
    return LabelledExamples(
        sample["text"].combine_chunks(), sample["label"].to_numpy() > 0
    )
