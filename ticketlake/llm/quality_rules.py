"""Rule-based quality filtering: per-document text metrics and per-host boilerplate removal.

Only built-in functions are used. Lines are shuffled as hashes, and the full text is shuffled only
if the caller reads its cleaned version.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import (
    IDENTITY_COLUMNS,
    WORD_PATTERN,
    identity,
    join_results,
    alias_columns,
    unique_column_name,
    text_or_empty,
    word_count,
)
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.sources.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 3


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add per-document text metrics, all of which are zero for a null or blank text.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    """
    temp_names = [
        unique_column_name(docs, name) for name in ("lines", "words", "windows")
    ]
    lines, words, ngrams = map(F.col, temp_names)
    temp_exprs = (
        F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0),
        _sorted_windows(words),
    )
    for name, expr in zip(temp_names, temp_exprs):
        docs = docs.withColumn(name, expr)
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(ngrams),
    }
    return docs.withColumns(
        {name: n.cast("bigint") for name, n in metrics.items()}
    ).drop(*temp_names)


def _sorted_windows(words: Column) -> Column:
    """Return all word n-grams with their ``start``, sorted so that duplicates are adjacent."""
    num_ngrams = F.size(words) - _REPEAT_WINDOW_WORDS + 1
    shifted = (
        F.slice(words, n + 1, num_ngrams).alias(f"word_{n}")
        for n in range(_REPEAT_WINDOW_WORDS)
    )
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), num_ngrams).alias("start"))
    return F.when(num_ngrams > 1, F.sort_array(ngrams))


def _count_repeated_window_words(ngrams: Column) -> Column:
    """Count the word positions covered by duplicate n-grams. ``ngrams`` must be sorted."""

    def is_duplicate_pair(pair: Column) -> Column:
        is_equal = F.lit(True)
        for n in reversed(range(_REPEAT_WINDOW_WORDS)):
            is_equal &= pair.one[f"word_{n}"] == pair.other[f"word_{n}"]
        return is_equal

    def get_word_positions(pair: Column) -> Column:
        starts = (pair.one.start, pair.other.start)
        return F.array(
            *(start + n for start in starts for n in range(_REPEAT_WINDOW_WORDS))
        )

    num_pairs = F.size(ngrams) - 1
    adjacent_pairs = F.arrays_zip(
        F.slice(ngrams, 1, num_pairs).alias("one"),
        F.slice(ngrams, 2, num_pairs).alias("other"),
    )
    positions = F.flatten(
        F.transform(F.filter(adjacent_pairs, is_duplicate_pair), get_word_positions)
    )
    return F.zeroifnull(F.array_size(F.array_distinct(positions)))


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents left with too little text.

    A line is removed if it appears in more than ``max_documents`` of a host's documents. To cover
    small hosts, it is also removed if it appears in more than ``max_share`` of them and in at least
    ``min_documents``. A document that loses lines is flagged as depleted unless it retains
    ``min_words`` words and ``min_share`` of its original word count.
    """

    max_documents: int = 10
    max_share: float = 0.5
    min_documents: int = 3
    min_words: int = 20
    min_share: float = 0.25


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text``, ``n_lines_removed``, ``n_words_removed`` and a ``depleted`` flag.

    Lines are compared by their letters, ignoring case and treating all numbers as equal. Lines
    without a letter or digit are always kept. A null ``host_col`` value is treated as its own host,
    a null text stays null, and duplicate rows count as one document. A text with no lines removed
    is never depleted, even if it is empty. See ``ticketlake.llm`` for other edge cases.
    """
    lines = materialize(_hash_lines(docs, host_col))
    frequent_lines = materialize(_find_frequent_lines(lines, limits)).withColumn(
        "goes", F.lit(True)
    )
    flagged_lines = salted_join(
        lines, frequent_lines, ["host", "line"], spread_by="doc_id"
    )
    # Collect sets rather than summing, so that duplicate rows are not double-counted.
    line = F.struct("line_no", "words")
    removals = flagged_lines.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(F.when(F.col("goes"), line)).alias("removed"),
        F.collect_set(line).alias("lines"),
    )
    removed_words = _array_sum(F.col("removed.words"))
    total_words = _array_sum(F.col("lines.words"))
    removals = removals.filter(F.size("removed") > 0).select(
        *IDENTITY_COLUMNS,
        F.col("removed.line_no").alias("line_nos"),
        removed_words.alias("words"),
        (
            total_words - removed_words
            < F.greatest(F.lit(limits.min_words), total_words * limits.min_share)
        ).alias("too_few"),
    )

    temp_name = unique_column_name(docs, "found")
    removal = F.col(temp_name)
    output_columns = {
        "clean_text": F.coalesce(
            _remove_lines(F.col("text"), removal.line_nos), "text"
        ),
        "n_lines_removed": F.zeroifnull(F.array_size(removal.line_nos)).cast("bigint"),
        "n_words_removed": F.zeroifnull(removal.words),
        "depleted": F.coalesce(removal.too_few, F.lit(False)),
    }
    return (
        join_results(docs, identity(host_col), removals, temp_name)
        .withColumns(output_columns)
        .drop(temp_name)
    )


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Normalize and hash each line that contains a word, returning one narrow row per line."""
    keyed_docs = docs.select(
        *alias_columns(identity(host_col)), F.xxhash64(host_col).alias("host"), "text"
    )
    lines = keyed_docs.select(
        *IDENTITY_COLUMNS,
        "host",
        F.posexplode(F.split("text", "\n")).alias("line_no", "text"),
    )
    normalized = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", "")
    return lines.filter(F.col("text").rlike(WORD_PATTERN)).select(
        *IDENTITY_COLUMNS,
        "host",
        "line_no",
        F.xxhash64(F.regexp_replace(normalized, r"\p{N}+", "0")).alias("line"),
        word_count(F.col("text")).alias("words"),
    )


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return the ``host`` and ``line`` hashes of all boilerplate lines."""
    doc_count = F.count_distinct(*IDENTITY_COLUMNS)
    alphanumeric_lines = lines.filter(F.col("line") != F.xxhash64(F.lit("")))
    line_counts = alphanumeric_lines.groupBy("host", "line").agg(
        doc_count.alias("documents")
    )
    exceeds_count = F.col("documents") > limits.max_documents
    line_counts = materialize(
        line_counts.filter(exceeds_count | (F.col("documents") >= limits.min_documents))
    )
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    exceeds_share = F.col("documents") > F.col("host_documents") * limits.max_share
    line_stats = lookup_join(line_counts, host_counts, ["host"], spread_by="line")
    return line_stats.filter(exceeds_count | exceeds_share).select("host", "line")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _remove_lines(text: Column, line_nos: Column) -> Column:
    """Return ``text`` without the lines at ``line_nos``, or null if ``line_nos`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Binding the lines to a lambda's argument makes Spark split the text only once.
    return F.when(
        line_nos.isNotNull(),
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    )
