"""Helpers for identifying and sampling documents and joining results back to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.scratch import materialize

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Names of the columns returned by ``identity``.
IDENTITY_COLUMNS = ("doc_id", "version")

DeriveColumnsFn = Callable[[Column], dict[str, Column]]


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def document_id() -> Column:
    """Return ``doc_id``, falling back to a surrogate id hashed from the text."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id)


def identity(*columns: str) -> dict[str, Column]:
    """Return a document's composite key: its id and a hash of its text and extra ``columns``."""
    return {"doc_id": document_id(), "version": F.xxhash64(text_or_empty(), *columns)}


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in [0, 1) that is stable across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, value: Column, derive: DeriveColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive`` builds from it."""
    temp_col = unique_column_name(docs, "value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame, keys: dict[str, Column], results: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results`` on ``keys`` as the struct ``output_col``, which is null if unmatched.

    Join keys are computed before the shuffle, so text is only shuffled if it is used downstream.
    """
    key_aliases = {key: unique_column_name(docs, f"our_{key}") for key in keys}
    result_struct = F.struct(
        *(column for column in results.columns if column not in keys)
    )
    keyed_results = results.select(
        *(F.col(key).alias(key_aliases[key]) for key in keys),
        result_struct.alias(output_col),
    )
    keyed_docs = docs.withColumns(
        {key_aliases[key]: value for key, value in keys.items()}
    ).drop(output_col)
    return keyed_docs.join(keyed_results, list(key_aliases.values()), "left").drop(
        *key_aliases.values()
    )


def resolve_binary_labels(
    docs: DataFrame, labels: DataFrame, *columns: str
) -> DataFrame:
    """Return one row of 0/1/null labels per labelled document in ``docs``; 1 wins on conflict."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_aggs = (
        F.max((F.col(c).cast("int") > 0).cast("int")).alias(c) for c in columns
    )
    return (
        matched_labels.groupBy("doc_id")
        .agg(*label_aggs)
        .dropna("all", subset=list(columns))
    )


def balanced_sample(df: DataFrame, stratum: Column, size: int) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``doc_id``, with an equal quota per stratum."""
    df = materialize(df)
    counts = df.groupBy(stratum.alias("stratum")).count().take(size + 1)
    if len(counts) > size:
        raise ValueError(f"a sample of {size} rows can't hold a row of every class")
    rates = [F.lit(size / len(counts) / row["count"]) for row in counts]
    rate_by_stratum = F.map_from_arrays(
        F.lit([row.stratum for row in counts]), F.array(*rates)
    )
    sampled = (
        df.filter(deterministic_uniform("doc_id") < rate_by_stratum[stratum])
        if counts
        else df
    )
    return materialize(sampled.orderBy(F.hash("doc_id"), *df.columns).limit(size))


def fetch_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto ``sample`` and sort it. The sample must be small enough to broadcast."""
    texts = docs.select(document_id().alias("doc_id"), "text")
    return (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy(*sample.columns)
        .agg(F.min("text").alias("text"))
        .orderBy(*sample.columns)
    )
