"""Feature extraction and train/test splitting for the ticket models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import words

# A ticket is held out for testing if its id ends in one of these.
_TEST_ID_SUFFIXES = ("0", "1", "2")


def assign_split(label: Column) -> Column:
    """Assign ``train`` or ``test`` deterministically by id, or ``unlabelled`` for a null label."""
    is_test = F.right("ticket_id", F.lit(1)).isin(*_TEST_ID_SUFFIXES)
    split = (
        F.when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    )
    return split.alias("split")


def tokenize_request() -> Column:
    """Tokenize the full request text into words."""
    return words(F.col("request"))


def with_features(tickets: DataFrame, terms: Column, size: int) -> DataFrame:
    """Add ``features`` by hashing the terms into ``size`` buckets, which bounds the model size.

    Term frequencies are binary, so repetitive text such as a pasted log gets no extra weight.
    """
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=size, binary=True
    )
    return hashing_tf.transform(tickets.withColumn("_terms", terms)).drop("_terms")


def build_training_set(
    tickets: DataFrame, label: Column, num_classes: int, size: int
) -> DataFrame:
    """Return the ``train`` split plus one empty example per class, so every class is present."""
    examples = tickets.filter(F.col("split") == "train").select(
        label.alias("label"), "features"
    )
    labels = tickets.sparkSession.range(num_classes, numPartitions=1).toDF("label")
    return examples.unionByName(
        with_features(labels, F.array().cast("array<string>"), size)
    )
