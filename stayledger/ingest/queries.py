"""Audit queries for the file deliveries logged in ``source_dir``."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.ingest import audits
from stayledger.sources.warehouse import Warehouse


def monthly_drop_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the monthly load, reporting each delivery's action, load order and affected row counts."""
    return audits.plan_monthly_load(
        *Warehouse(spark, source_dir).sources(
            "drop_files", "drop_lines", "listings_raw"
        )
    )


def drop_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the missing, unknown and renamed columns in each delivery."""
    return audits.audit_headers(
        *Warehouse(spark, source_dir).sources("drop_files", "drop_lines")
    )


def drop_line_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report malformed lines and failed type conversions, and write them with their raw lines to a quarantine table."""
    warehouse = Warehouse.sandbox(spark, source_dir)
    errors_df = audits.find_line_errors(*warehouse.sources("drop_files", "drop_lines"))
    return warehouse.write("quarantine.line_faults", errors_df).drop("line")


def redelivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the observations each redelivered file would add, remove or change in the data stored for its path."""
    return audits.count_pending_corrections(
        *Warehouse(spark, source_dir).sources(
            "drop_files", "drop_lines", "listings_raw"
        )
    )
