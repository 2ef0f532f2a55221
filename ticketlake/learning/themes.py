"""Extract recurring themes from requests as candidates for finer ticket categories.

Requests are split into clauses, and identical clauses are aggregated. The first pass finds
collocations: adjacent words that frequently co-occur. The second splits each clause into phrases
wherever a bigram is not a collocation. A theme is a frequent phrase associated with one ticket
type, which excludes greetings, places and dates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import normalize_nfc, words
from ticketlake.model import TICKET_TYPES
from ticketlake.operators.selection import most_frequent
from ticketlake.operators.skew import lookup_join
from ticketlake.operators.tickets import first_tickets
from ticketlake.sources.scratch import materialize

_CLAUSE_DELIMITER_PATTERN = r"[,.;:!?\n]"
_MIN_MENTIONS = 5
# A bigram is a collocation if it occurs in at least this share of clauses with its rarer word.
_MIN_COHESION = 0.25
# A theme's main type share must exceed that type's base rate by this fraction of (1 - base rate),
# plus a margin of this many standard errors.
_MIN_TYPE_ASSOCIATION = 0.25
_Z_SCORE_THRESHOLD = 3


def find_themes(lake: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """Return the themes that occur in at least a ``min_support`` fraction of all clauses.

    Each row has the clause count (``mentions``), the most frequent known ticket type and its share,
    and the mentions in tickets of unknown type (``untyped``), which the theme could classify.
    """
    clauses = materialize(_extract_clauses(lake))
    counts_by_type = dict(clauses.groupBy("type").sum("count").collect())
    min_mentions = max(
        _MIN_MENTIONS, math.ceil(min_support * sum(counts_by_type.values()))
    )

    typed_count = F.nvl2("type", "count", F.lit(0))
    themes = (
        _extract_phrases(clauses, _find_collocations(clauses, min_mentions))
        .groupBy("theme", "type")
        .agg(F.sum("count").alias("count"))
        .groupBy("theme")
        .agg(
            F.sum("count").alias("mentions"),
            most_frequent("type", "count").alias("main_type"),
            F.try_divide(F.max(typed_count), F.sum(typed_count)).alias(
                "main_type_share"
            ),
            F.sum(F.col("count") - typed_count).alias("untyped"),
        )
    )
    return themes.filter(
        (F.col("mentions") >= min_mentions) & _has_type_association(counts_by_type)
    )


def _extract_clauses(lake: DataFrame) -> DataFrame:
    """Return each clause's ``words`` and ticket ``count`` per type (null for unknown types)."""
    known_type = F.when(F.col("type").isin(*TICKET_TYPES), F.col("type")).alias("type")
    clauses = F.array_distinct(F.split("request", _CLAUSE_DELIMITER_PATTERN))
    return (
        first_tickets(lake, known_type, "request")
        .withColumn("clause", F.explode(clauses))
        .filter(F.col("clause").rlike(r"\p{L}"))
        .groupBy("type", "clause")
        .count()
        .select("type", "count", words(normalize_nfc(F.col("clause"))).alias("words"))
        .withColumn("clause_id", F.monotonically_increasing_id())
    )


def _build_bigrams(tokens: Column) -> Column:
    """Return the space-separated bigram starting at each token, with null for the last token."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.zip_with(
        tokens, next_tokens, lambda left, right: F.concat(left, F.lit(" "), right)
    )


def _find_collocations(clauses: DataFrame, min_mentions: int) -> DataFrame:
    """Return the distinct bigrams (``pair``) that meet the frequency and cohesion thresholds."""
    term_counts = materialize(
        clauses.withColumn(
            "term", F.explode(F.array_union("words", _build_bigrams(F.col("words"))))
        )
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("term").isNotNull() & (F.col("count") >= min_mentions))
    )
    is_bigram = F.col("term").contains(" ")
    bigrams = term_counts.filter(is_bigram).toDF("pair", "together")
    bigram_tokens = bigrams.withColumn("term", F.explode(F.split("pair", " ")))
    with_counts = lookup_join(
        bigram_tokens,
        term_counts.filter(~is_bigram),
        ["term"],
        spread_by="pair",
        how="inner",
    )
    collocations = with_counts.filter(
        F.col("together") >= _MIN_COHESION * F.col("count")
    )
    return collocations.select("pair").distinct()


def _extract_phrases(clauses: DataFrame, collocations: DataFrame) -> DataFrame:
    """Return one row per clause and ``theme``, a sequence of words linked by collocations."""
    exploded = F.posexplode(
        F.arrays_zip("words", _build_bigrams(F.col("words")).alias("pair"))
    )
    tokens = (
        clauses.select("clause_id", "type", "count", exploded)
        .select("*", "col.*")
        .drop("col")
    )
    separators = collocations.withColumn("separator", F.lit(" "))
    delimited_token = F.concat("words", F.coalesce("separator", F.lit(","))).alias(
        "piece"
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("pos", delimited_token)))["piece"], ""
    )
    return (
        lookup_join(tokens, separators, ["pair"], spread_by="clause_id")
        .groupBy("clause_id", "type", "count")
        .agg(F.array_distinct(F.array_remove(F.split(text, ","), "")).alias("phrases"))
        .select("type", "count", F.explode("phrases").alias("theme"))
    )


def _has_type_association(counts_by_type: dict[str | None, int]) -> Column:
    """Return whether a theme's main type significantly exceeds its base rate in typed clauses."""
    counts = [counts_by_type.get(ticket_type, 0) for ticket_type in TICKET_TYPES]
    type_position = F.array_position(
        F.lit(list(TICKET_TYPES)), F.col("main_type")
    ).cast("int")
    base_rate = F.try_divide(
        F.get(F.lit(counts), type_position - 1), F.lit(sum(counts))
    )
    std_error = F.sqrt(
        F.try_divide(base_rate * (1 - base_rate), F.col("mentions") - F.col("untyped"))
    )
    threshold = (
        base_rate
        + _MIN_TYPE_ASSOCIATION * (1 - base_rate)
        + _Z_SCORE_THRESHOLD * std_error
    )
    return F.col("main_type_share") >= threshold
