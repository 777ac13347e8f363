"""Top-N and bottom-N ranking by a measure, including ties.

Each rank is filtered immediately, which lets Spark keep only each task's top-ranked rows before the shuffle.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whether rows with a null measure rank highest, as in a SQL descending sort, or are excluded.
NullHandling = Literal["highest", "ignore"]


def filter_rankable(df: DataFrame, measure: str, nulls: NullHandling) -> DataFrame:
    """Return the rows eligible for ranking by ``measure`` under the given null handling."""
    return {"highest": df, "ignore": df.filter(F.col(measure).isNotNull())}[nulls]


def top_ranked(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return each key's rows whose ``rank`` by ``order_by`` is at most ``places``. Ties share a rank and leave gaps."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= places)


def top_and_bottom(df: DataFrame, measure: str, places: int) -> DataFrame:
    """Return the distinct top and bottom rows by ``measure``, nulls highest. ``is_top`` is true for rows in both sets."""
    top_df = top_ranked(df, [], [F.desc_nulls_first(measure)], places).withColumn(
        "is_top", F.lit(True)
    )
    bottom_df = top_ranked(df, [], [F.asc_nulls_last(measure)], places).withColumn(
        "is_top", F.lit(False)
    )
    return (
        top_df.unionByName(bottom_df)
        .groupBy(*df.columns)
        .agg(F.bool_or("is_top").alias("is_top"))
    )
