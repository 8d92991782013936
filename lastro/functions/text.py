"""Tokenization of free text, with case and Unicode normalization for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.columns import ColumnLike, as_column


def normalize_nfc(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFC, using Spark's bundled ICU library to keep execution in the JVM."""
    text = as_column(text)
    normalizer_class = F.lit("com.ibm.icu.text.Normalizer")
    return F.when(
        text.isNotNull(),
        F.reflect(normalizer_class, F.lit("compose"), text, F.lit(False)),
    )


def words(text: ColumnLike) -> Column:
    """Tokenize text into NFC-normalized, lowercase alphanumeric words."""
    return F.regexp_extract_all(
        F.lower(normalize_nfc(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )


def normalize_search_term(term: str) -> str:
    """Normalize a search term the same way ``words`` normalizes tokens."""
    return unicodedata.normalize("NFC", term).lower()
