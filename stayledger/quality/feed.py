"""Audits of the raw listings that detect a broken or changed upstream feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import month_start
from stayledger.ingest.paths import MONTH_FILE_NAME
from stayledger.operators.joins import union_all
from stayledger.schemas import LISTING_COLUMNS


def audit_source_files(raw_df: DataFrame) -> DataFrame:
    """Count late-arriving rows, null keys, and within-file and cross-file duplicates for each source file."""
    month, year = (
        F.regexp_extract("source_file", f"(?:^|/){MONTH_FILE_NAME}", group)
        for group in (1, 2)
    )
    file_month = F.when(
        year > "0000", F.concat_ws("-", year, month, F.lit("01"))
    ).try_cast("date")
    row_count = F.col("rows")
    has_key = F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()

    # Pre-aggregate duplicates so that each key's window has one row per file.
    key_counts_df = raw_df.groupBy("listing_id", "scraped_date", "source_file").agg(
        F.count("*").alias("rows")
    )
    daily_counts_df = (
        key_counts_df.withColumn(
            "files", F.count("*").over(Window.partitionBy("listing_id", "scraped_date"))
        )
        .groupBy("source_file", "scraped_date")
        .agg(
            *alias_columns(
                rows=F.sum(row_count),
                keyless_rows=F.sum(F.when(has_key, 0).otherwise(row_count)),
                repeated_rows=F.sum(F.when(has_key, row_count - 1).otherwise(0)),
                shared_rows=F.sum(
                    F.when(has_key & (F.col("files") > 1), row_count).otherwise(0)
                ),
            )
        )
    )
    late_rows = F.sum(
        F.when(F.col("scraped_date") < F.col("file_month"), row_count).otherwise(0)
    )
    totals = {
        name: F.sum(name) for name in ("keyless_rows", "repeated_rows", "shared_rows")
    }
    grouped_by_file = daily_counts_df.withColumn("file_month", file_month).groupBy(
        "source_file", "file_month"
    )
    return grouped_by_file.agg(
        *alias_columns(row_count=F.sum(row_count), late_rows=late_rows, **totals)
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute exact row, null, NaN and distinct counts per month and listing column.

    Columns of the same data type are profiled together. Each column is read once, and no value is cast to string.
    """
    return union_all(
        _profile_columns_of_type(raw_df, data_type)
        for data_type in dict.fromkeys(LISTING_COLUMNS.values())
    )


def _profile_columns_of_type(raw_df: DataFrame, data_type: str) -> DataFrame:
    columns = [name for name in LISTING_COLUMNS if LISTING_COLUMNS[name] == data_type]
    unpivoted_df = raw_df.unpivot(
        month_start("scraped_date").alias("month_start"),
        columns,
        "column_name",
        "value",
    )
    row_count = F.col("count")
    is_null = F.col("value").isNull()
    is_nan = F.isnan("value") if data_type == "double" else F.lit(False)
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("month_start", "column_name")
        .agg(
            *alias_columns(
                row_count=F.sum(row_count),
                null_count=F.sum(F.when(is_null, row_count).otherwise(0)),
                nan_count=F.sum(F.when(is_nan, row_count).otherwise(0)),
                distinct_count=F.count_if(~is_null & ~is_nan),
            )
        )
    )
