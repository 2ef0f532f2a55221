"""Normalization and tokenization of labels and free text."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no Unicode normalization function, but it bundles ICU for collation support.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"

# Characters treated as whitespace in free text, in addition to the ASCII space.
_OTHER_WHITESPACE = "\t\r\n\N{NO-BREAK SPACE}"


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC."""
    return _normalize_unicode(text, "compose")


def tidy(text: Column) -> Column:
    """Normalize to NFC, then collapse and trim whitespace. Return null if the result is empty."""
    text = normalize_nfc(text)
    for char in _OTHER_WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.nullif(F.trim(F.regexp_replace(text, "  +", " ")), F.lit(""))


def canonicalize_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the matching label, ignoring case, accents and padding, or null if none matches."""

    def fold_case_and_accents(decomposed: Column) -> Column:
        return F.lower(F.regexp_replace(decomposed, r"\p{M}", ""))

    lookup = F.map_from_arrays(
        F.array(
            *(
                fold_case_and_accents(F.lit(unicodedata.normalize("NFD", label)))
                for label in labels
            )
        ),
        F.lit(list(labels)),
    )
    matched_label = F.try_element_at(
        lookup, fold_case_and_accents(_normalize_unicode(F.trim(text), "decompose"))
    )
    return F.when(text.isin(*labels), text).otherwise(matched_label)


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenize text into lowercase alphabetic words, in order. Null yields an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(rf"\p{{L}}{{{min_length},}}"), 0)


def _normalize_unicode(text: Column, method: str) -> Column:
    compatibility_form = F.lit(False)
    normalized = F.java_method(
        F.lit(_NORMALIZER_CLASS), F.lit(method), text, compatibility_form
    )
    return F.when(text.isNotNull(), normalized)
