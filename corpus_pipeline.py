"""From raw documents to a training mix, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. See ``ticketlake.llm`` for how nulls,
empty tables and extra columns are handled.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.corpus import read_corpus_table
from ticketlake.llm.decontamination import find_contamination
from ticketlake.llm.jaccard_join import drop_near_duplicates
from ticketlake.llm.mixing import assign_cyclic_weights, expand_copies, plan_mix
from ticketlake.llm.pii import replace_personal_data
from ticketlake.llm.queries import SOURCE_WEIGHTS, judge_toxicity, get_surrogate_key
from ticketlake.session import build_session
from ticketlake.sources.scratch import materialize_and_clean_up


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on ``labels``.

    Documents with no words are kept.
    """
    scored_df = judge_toxicity(
        _alias_extra_columns(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _restore_column_names(scored_df.filter(~F.col("rejected")), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact or near-duplicates.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches ``benchmark``."""
    flagged_df = find_contamination(
        _alias_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter(~F.col("contaminated")), docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts. No rows are dropped."""
    pseudonymised_df = replace_personal_data(
        _alias_extra_columns(docs), get_surrogate_key(spark)
    )
    if "n_chars" in docs.columns:
        length = F.when(F.size("entities") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        pseudonymised_df = pseudonymised_df.withColumn("n_chars", length)
    return _restore_column_names(pseudonymised_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning one row per copy, numbered by ``copy_no``.

    Documents with no words are dropped.
    """
    docs = docs.drop("copy_no")
    copies_df = expand_copies(
        plan_mix(
            _alias_extra_columns(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
        )
    )
    return _restore_column_names(copies_df, docs, "copy_no")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
]

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias extra columns by position so that operator output columns cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in _DOCUMENT_COLUMNS else f"other_{n}"
            for n, name in indexed_columns
        )
    )


def _restore_column_names(
    df: DataFrame, docs: DataFrame, *result_columns: str
) -> DataFrame:
    """Select the columns of ``docs`` under their original names, followed by ``result_columns``."""
    return df.select(*_alias_extra_columns(docs).columns, *result_columns).toDF(
        *docs.columns, *result_columns
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
