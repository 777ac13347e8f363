"""Dry-run audits that report how a load would handle the delivered files.

The audits read the delivery log: ``files_df`` has one row per delivery and ``lines_df`` one row per non-header line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.csv_fields import (
    MISSING_TOKENS,
    header_names,
    is_blank,
    typed_value,
)
from stayledger.functions.numbers import nan_to_null
from stayledger.ingest.lines import (
    COLUMN_ALIASES,
    is_malformed,
    split_lines,
    with_listing_columns,
)
from stayledger.ingest.paths import MONTHLY_PATH
from stayledger.operators.joins import lookup_join, union_all
from stayledger.operators.latest import max_row_per_key
from stayledger.schemas import LISTING_COLUMNS
from stayledger.session import materialize


def plan_monthly_load(
    files_df: DataFrame, lines_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return the monthly load's ``action``, load order and affected row counts for each delivery."""
    is_monthly_file = F.col("path").rlike(MONTHLY_PATH)
    month, year = (
        F.when(is_monthly_file, F.regexp_extract("path", MONTHLY_PATH, group)).cast(
            "int"
        )
        for group in (1, 2)
    )
    stored_counts_df = raw_df.groupBy(F.col("source_file").alias("path")).agg(
        F.count("*").alias("stored_rows")
    )
    deliveries_df = (
        _with_line_counts(files_df, lines_df)
        .join(stored_counts_df, "path", "left")
        .fillna({"stored_rows": 0})
    )

    # Lines and rows are already aggregated to counts, so this window sorts only one narrow row per delivery.
    load_window = Window.partitionBy(is_monthly_file).orderBy(
        year, month, "path", "arrived_at", "file_id"
    )
    nonempty_path = F.when(F.col("line_count") > 0, F.col("path"))
    prev_nonempty_path = F.last(nonempty_path, ignorenulls=True).over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    action = (
        F.when(~is_monthly_file, "ignore")
        .when(F.col("line_count") == 0, "empty")
        .when(
            (F.col("stored_rows") > 0) | (prev_nonempty_path == F.col("path")),
            "replace",
        )
        .otherwise("load")
    )
    load_order = F.when(is_monthly_file, F.row_number().over(load_window))
    plan_cols = alias_columns(
        action=action, drop_year=year, drop_month=month, load_order=load_order
    )
    return deliveries_df.select(
        "file_id", "path", *plan_cols, "line_count", "stored_rows"
    )


def audit_headers(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Report each delivery's ``missing``, ``unknown`` and ``renamed`` columns, with the number of affected lines."""
    expected_names = F.lit(list(LISTING_COLUMNS))
    mismatched_names = F.concat(
        F.array_except(expected_names, "names"), F.array_except("names", expected_names)
    )
    column_name = F.col("column_name")
    finding = F.when(column_name.isin(*LISTING_COLUMNS), "missing").otherwise("unknown")
    for alias, canonical_name in COLUMN_ALIASES.items():
        is_renamed = F.array_contains("names", alias) & ~F.array_contains(
            "names", canonical_name
        )
        finding = F.when(is_renamed & (column_name == alias), "renamed").when(
            ~is_renamed | (column_name != canonical_name), finding
        )
    return (
        _with_line_counts(files_df.filter(~is_blank(F.col("header"))), lines_df)
        .withColumn("names", F.array_remove(header_names(F.col("header")), ""))
        .withColumn("column_name", F.explode(mismatched_names))
        .select("file_id", "path", column_name, finding.alias("finding"), "line_count")
        .dropna(subset="finding")
    )


def find_line_errors(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return one row per structural error or failed type conversion, including the full ``line``."""
    # Explode each line into one row per listing column, plus a final row for structural errors.
    fields_df = split_lines(lines_df, files_df.select("file_id", "header")).select(
        "*", F.posexplode(F.array_append("places", -1)).alias("column", "place")
    )
    column_name = F.get(F.lit(list(LISTING_COLUMNS)), "column")
    is_value = F.col("column") < len(LISTING_COLUMNS)
    error_cols = alias_columns(
        fault=F.when(is_value, "bad_value").otherwise(F.col("fault")),
        column_name=column_name,
    )
    return (
        fields_df.withColumn("raw_value", F.get("fields", "place"))
        .filter(
            F.when(is_value, ~is_malformed() & _is_invalid_value()).otherwise(
                F.col("fault").isNotNull()
            )
        )
        .select("line_id", "file_id", *error_cols, "raw_value", "line")
    )


def count_pending_corrections(
    files_df: DataFrame, lines_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Count added, removed, changed and unchanged observations for each file the monthly load would replace.

    An observation is keyed by listing and scrape date. Its existing and incoming rows are compared by hash sum.
    """
    stored_paths_df = raw_df.select(F.col("source_file").alias("path")).distinct()
    redeliveries_df = materialize(
        files_df.filter(F.col("path").rlike(MONTHLY_PATH)).join(
            stored_paths_df, "path"
        ),
        "redeliveries",
    )
    valid_lines_df = split_lines(lines_df, redeliveries_df, COLUMN_ALIASES).filter(
        ~is_malformed()
    )
    nonempty_files_df = valid_lines_df.select(
        "path", "arrived_at", "file_id"
    ).distinct()
    latest_files_df = materialize(
        max_row_per_key(nonempty_files_df, ["path"], ["arrived_at", "file_id"]).drop(
            "arrived_at"
        ),
        "winners",
    )

    incoming_df = with_listing_columns(
        lookup_join(valid_lines_df, latest_files_df, ["path", "file_id"], "inner")
    )
    existing_df = lookup_join(
        raw_df.withColumnRenamed("source_file", "path"),
        latest_files_df,
        ["path"],
        "inner",
    )
    value_cols = [
        nan_to_null(name) if dtype == "double" else F.col(name)
        for name, dtype in LISTING_COLUMNS.items()
    ]
    row_hash = F.xxhash64(*value_cols, *map(F.isnull, value_cols)).cast("decimal(20,0)")
    checksums_df = (
        union_all(
            [
                existing_df.withColumn("before", row_hash),
                incoming_df.withColumn("after", row_hash),
            ]
        )
        .groupBy("path", "listing_id", "scraped_date")
        .agg(*alias_columns(before=F.sum("before"), after=F.sum("after")))
    )
    before, after = F.col("before"), F.col("after")
    change_conditions = {
        "added": before.isNull(),
        "removed": after.isNull(),
        "changed": before != after,
        "same": before == after,
    }
    return checksums_df.groupBy("path").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        )
    )


def _is_invalid_value() -> Column:
    dtypes = list(LISTING_COLUMNS.values())
    is_invalid = F.when(F.col("raw_value").isNull(), False)
    for dtype in sorted(set(dtypes) - {"string"}):
        column_indices = [
            i for i, column_dtype in enumerate(dtypes) if column_dtype == dtype
        ]
        is_invalid = is_invalid.when(
            F.col("column").isin(column_indices),
            typed_value("raw_value", dtype).isNull(),
        )
    return is_invalid & ~F.trim("raw_value").isin(*MISSING_TOKENS)


def _with_line_counts(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    counts_df = (
        lines_df.filter(~is_blank(F.col("line")))
        .groupBy("file_id")
        .agg(F.count("*").alias("line_count"))
    )
    return files_df.join(counts_df, "file_id", "left").fillna({"line_count": 0})
