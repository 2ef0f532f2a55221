"""Per-group row selection. Rows are reduced before the shuffle, so hot keys do not cause skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(
    df: DataFrame, by: Sequence[str], order: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return each group's first row by ``order``, with ``aggs`` computed over the whole group."""
    return _select_row_per_group(F.min, df, by, order, aggs)


def last_by(
    df: DataFrame, by: Sequence[str], order: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return each group's last row by ``order``, with ``aggs`` computed over the whole group."""
    return _select_row_per_group(F.max, df, by, order, aggs)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in the ``place`` column.

    Spark also applies the row number limit before the shuffle (``WindowGroupLimit``).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count (smallest on ties)."""
    sort_key = F.when(
        F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)
    )
    return F.min_by(value_col, sort_key)


def _select_row_per_group(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*by, *order)]
    selected = df.groupBy(*by).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_picked"), *aggs
    )
    return selected.select("*", "_picked.*").drop("_picked")
