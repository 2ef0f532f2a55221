"""Deduplicate rows in a stream."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate rows by ``key_col`` across micro-batches and restarts.

    There is no watermark, so duplicates are detected however late they arrive. State therefore
    grows by one key per output row, which is why the sinks use a disk-backed state store.

    Streaming deduplication does no map-side aggregation before its shuffle, so duplicates are
    first dropped within each Arrow batch to keep a hot key from overloading one task. Only the
    key column is sent to Python for this; the other columns stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_in_arrow_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    flagged_df = df.withColumn(
        "_is_first", is_first_in_arrow_batch.asNondeterministic()(key_col)
    )
    return flagged_df.filter("_is_first").drop("_is_first").dropDuplicates([key_col])
