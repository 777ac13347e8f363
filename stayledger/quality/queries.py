"""Standalone data quality audits over the source tables in ``source_dir``."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.models import silver, star
from stayledger.models.derived import load_models
from stayledger.quality import dimensions, feed, geography
from stayledger.schemas import HISTORY_KEYS
from stayledger.sources.warehouse import Warehouse


def duplicate_host_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hosts that fail the host dimension's uniqueness test, with their conflicting attributes."""
    return dimensions.find_duplicate_hosts(
        silver.dim_hosts(load_models(spark, source_dir).clean())
    )


def history_interval_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return history table keys with overlaps, gaps, duplicate start dates or not exactly one open version."""
    warehouse = Warehouse(spark, source_dir)
    return dimensions.find_interval_violations(
        {name: warehouse.source(name) for name in HISTORY_KEYS}
    )


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows duplicated or dropped by the marts' dimension joins, per month."""
    models = load_models(spark, source_dir)
    return dimensions.reconcile_marts(
        models.fact(), models.dim_host(), models.dim_location()
    )


def version_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count gold fact rows whose dimension version is missing or was not valid at the time, per dimension and month."""
    dims = star.build_dimensions(Warehouse(spark, source_dir))
    return dimensions.count_version_matches(
        load_models(spark, source_dir).fact(), dims.values()
    )


def source_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late rows, missing keys and duplicate observations within and across files, per source file."""
    return feed.audit_source_files(load_models(spark, source_dir).raw())


def listing_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the missing and distinct values of every listing column by month."""
    return feed.profile_columns(load_models(spark, source_dir).raw())


def geography_match_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return place names with no census match, with the failed lookup and affected row counts."""
    models = load_models(spark, source_dir)
    return geography.find_match_gaps(
        models.raw(), models.suburbs(), models.codes(), models.g02()
    )


def neighbourhood_name_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the closest known suburb name for each unmatched host neighbourhood."""
    models = load_models(spark, source_dir)
    return geography.suggest_name_corrections(models.raw(), models.suburbs())
