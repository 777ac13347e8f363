"""Row counts that jobs use to report on their output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import union_all
from stayledger.session import create_local_dataframe


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the name and ``row_count`` of each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = create_local_dataframe(
        spark, [(name, 0) for name in tables], f"{name_col} string, row_count bigint"
    )
    row_marker_dfs = [
        df.select(F.lit(name), F.lit(1)).toDF(*zero_counts_df.columns)
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts_df, *row_marker_dfs])
        .groupBy(name_col)
        .agg(F.sum("row_count").alias("row_count"))
    )
