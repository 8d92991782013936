"""Jobs that run each corpus operator on the full tables in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). These jobs report digests of the
output texts and token ids, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.corpus import read_corpus_table, settle
from lastro.llm.decontamination import find_contamination
from lastro.llm.labelled import LabelledExamples, held_out, sample_labelled_examples
from lastro.llm.language_model import fit_language_model, score_documents
from lastro.llm.near_duplicates import find_near_duplicate_clusters
from lastro.llm.packing import tokenize_and_chunk, pack_chunks
from lastro.llm.quality_classifier import fit_quality, score_quality, build_word_vectors
from lastro.llm.quality_rules import apply_quality_rules, build_language_profiles
from lastro.llm.substrings import remove_repeats
from lastro.llm.token_counts import load_tiktoken_vocabulary, count_tokens
from lastro.llm.toxicity import fit_toxicity, score_toxicity
from lastro.llm.warc import base32_sha1, read_archives, write_archives
from lastro.operators.joins import join_lookup
from lastro.session import resolve_output_dir

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum ``doc_id`` in its cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels that are not held out, and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _scores_to_predictions(
        score_toxicity(
            docs, fit_toxicity(sample_training_examples(docs, data_dir, "toxic"))
        ),
        TOXICITY_THRESHOLD,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model fitted on the 90% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that duplicate an earlier 20-word passage and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the count-based quality rules and its language profile."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, build_language_profiles(docs))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a public 50,000-token vocabulary."""
    vocabulary = load_tiktoken_vocabulary(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = resolve_output_dir(spark, out_dir, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload = F.when(F.col("problem").isNull(), F.col("payload")).otherwise(
        F.raise_error(F.col("problem"))
    )
    metadata = F.struct(
        "page_id",
        F.length(payload).cast("long").alias("size"),
        base32_sha1(payload).alias("digest"),
    )
    response_id = F.coalesce("refers_to", "record_id").alias("response_id")
    records = read_archives(spark, archive_dir)
    records = settle(
        records.select(
            "page_id", "record_type", response_id, metadata.alias("response")
        )
    )
    responses = records.filter("record_type = 'response'").select(
        "response_id", "response"
    )
    return join_lookup(
        records.drop("response"), responses, "response_id", how="left"
    ).select(
        "page_id",
        F.col("response.size").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response.page_id")).alias(
            "refers_to"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels that are not held out, and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        sample_training_examples(docs, data_dir, "quality"), build_word_vectors(docs)
    )
    return _scores_to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk to a sequence, replacing its token ids with their CRC-32 checksum."""
    chunks = tokenize_and_chunk(
        docs, _tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), by_word=True
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sample_training_examples(
    docs: DataFrame, data_dir: str, label_col: str
) -> LabelledExamples:
    """Return a bounded sample of documents with labels from ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return sample_labelled_examples(
        docs, labels.filter(~held_out(CLASSIFIER_FOLDS)), label_col
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
