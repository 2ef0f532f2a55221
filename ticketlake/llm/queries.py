"""Corpus jobs. Each applies one operator to the ``documents`` table in a table directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.corpus import read_corpus_table
from ticketlake.llm.decontamination import find_contamination
from ticketlake.llm.jaccard_join import jaccard_join
from ticketlake.llm.language_id import fit_language_model, identify_languages
from ticketlake.llm.mixing import assign_cyclic_weights, plan_mix
from ticketlake.llm.pii import replace_personal_data
from ticketlake.llm.quality_ranker import (
    fit_ranker,
    build_preference_pairs,
    score_quality,
    compute_strength_histogram,
)
from ticketlake.llm.quality_rules import compute_text_metrics, remove_frequent_lines
from ticketlake.llm.substring_dedup import remove_repeated_windows
from ticketlake.llm.suffix_dedup import remove_repeated_bytes
from ticketlake.llm.toxicity import classify_toxicity, fit_chain

# Spark config key for the surrogate secret. Spark redacts configs with "secret" in the name in logs.
SURROGATE_SECRET_CONF = "spark.ticketlake.surrogateSecret"
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.7


def load_reference_sql(job: str) -> str:
    """Load a job's DuckDB reference query from the ``sql`` directory. Not every job has one."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None)
    return secret.encode() if secret else None


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply a classifier chain of ``spam`` (low quality) and ``toxic`` (rejected)."""
    labels = labels.withColumn("spam", 1 - F.col("quality"))
    return classify_toxicity(
        docs, fit_chain(docs, labels, ["spam", "toxic"]), reject=["toxic"]
    )


def pseudonymised_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with their positions."""
    docs = read_corpus_table(spark, tables, "documents")
    return replace_personal_data(docs, get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        F.size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the same size as the corpus."""
    docs = read_corpus_table(spark, tables, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents as ``kept`` unless they are short, repetitive or mostly host boilerplate."""
    docs = remove_frequent_lines(
        compute_text_metrics(read_corpus_table(spark, tables, "documents"))
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return docs.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        *("n_lines_removed", "n_words_removed"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents and accept those above the quantile that best fits the labels."""
    docs = read_corpus_table(spark, tables, "documents")
    labels = read_corpus_table(spark, tables, "labels").filter(~is_held_out())
    ranker = fit_ranker(docs, build_preference_pairs(docs, labels))
    histogram = compute_strength_histogram(docs, ranker, labels)
    cutoff = histogram.quantile(histogram.best_share())
    return score_quality(docs, ranker, cutoff, QUALITY_THRESHOLD).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, tables, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus_table(spark, tables, "documents"))


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Return benchmark contamination stats per document, with a digest of the matched item ids."""
    docs = read_corpus_table(spark, tables, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, tables, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document stats and a digest of the kept bytes."""
    return remove_repeated_bytes(read_corpus_table(spark, tables, "documents")).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 13-word windows; return per-document stats and a digest of the kept text."""
    return remove_repeated_windows(
        read_corpus_table(spark, tables, "documents")
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity flag and classifier chain probabilities."""
    docs = read_corpus_table(spark, tables, "documents")
    scored = judge_toxicity(docs, read_corpus_table(spark, tables, "labels"))
    return scored.select(
        "doc_id", F.col("rejected").alias("toxic"), "toxic_score", "spam_score"
    )
