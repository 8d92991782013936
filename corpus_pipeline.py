"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the data directory with the ``labels`` and ``benchmark`` tables. Every stage but the last preserves
the columns of ``docs``. See each operator's docstring for how it handles null, empty and duplicate rows.

Run it as ``spark-submit corpus_pipeline.py DATA OUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.corpus import SHUFFLE_CLEANUP_CONF, read_corpus_table
from lastro.llm.decontamination import drop_contaminated
from lastro.llm.near_duplicates import drop_near_duplicates
from lastro.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    sample_training_examples,
)
from lastro.llm.substrings import remove_repeats
from lastro.llm.toxicity import drop_toxic, fit_toxicity
from lastro.session import create_session, resolve_output_dir, settings_applied


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(sample_training_examples(docs, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update ``n_chars``. Drop documents that lose all their words."""
    has_removals = F.col("n_removed") > 0
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(has_removals, n_chars).otherwise(F.col("document.n_chars")),
        )
    deduplicated_df = remove_repeats(docs).filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return deduplicated_df.select(document.alias("document")).select("document.*")


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share a word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of each remaining document to training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's output to ``<out_dir>/<stage>.parquet``."""
    output_root = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        with settings_applied(spark, SHUFFLE_CLEANUP_CONF):
            result_df.write.parquet(f"{output_root}/{name}.parquet")
        docs = read_corpus_table(spark, output_root, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.data, arguments.out)
