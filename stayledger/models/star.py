"""The gold star schema: four SCD Type 2 dimensions and a fact table that references one version of each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.dates import fill_open_end
from stayledger.functions.keys import key_part, trim_and_lower, surrogate_key
from stayledger.functions.measures import stay_measures
from stayledger.operators.joins import fits_one_task
from stayledger.operators.timeline import (
    Fallback,
    join_timeline,
    oldest_first_timeline,
    filter_to_month_starts,
)
from stayledger.schemas import HOST_PROFILE
from stayledger.sources.warehouse import Warehouse

# Maps each dimension's surrogate key to the natural key that the fact joins on.
NATURAL_KEYS = {
    "host_sk": "host_id",
    "location_sk": "host_neighbourhood",
    "property_sk": "property_type",
    "roomtype_sk": "room_type",
}

# Natural keys that are trimmed and lowercased before comparison.
_NAME_KEY_COLUMNS = ("host_neighbourhood", "property_type", "room_type")

_HOST_START_COLUMN = "host_start"

_FACT_VALUE_COLUMNS = (
    "host_id",
    "listing_neighbourhood",
    *_NAME_KEY_COLUMNS,
    "has_availability",
    "availability_30",
    "price",
    "review_scores_rating",
    "stays_in_month",
    "est_revenue",
    "accommodates",
)


def dim_host(history: DataFrame) -> DataFrame:
    """Build the host dimension with a non-null ``valid_to``. A host's versions with the same start share a key."""
    return _build_dim_from_intervals(history, "host_sk", *HOST_PROFILE)


def dim_location(history: DataFrame) -> DataFrame:
    """Build the location dimension with a non-null ``valid_to``. A location's versions with the same start share a key."""
    return _build_dim_from_intervals(history, "location_sk", "lga_name", "lga_code")


def dim_property(history: DataFrame) -> DataFrame:
    """Build the property type dimension. Each version is valid from its snapshot until the next."""
    return _build_dim_from_snapshots(history, "property_sk")


def dim_roomtype(history: DataFrame) -> DataFrame:
    """Build the room type dimension. Each version is valid from its snapshot until the next."""
    return _build_dim_from_snapshots(history, "roomtype_sk")


def build_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the four dimensions from the warehouse's history tables, keyed by table name."""
    return {
        "gold.dim_host_scd": dim_host(warehouse.source("host_history")),
        "gold.dim_location_scd": dim_location(warehouse.source("location_history")),
        "gold.dim_property_scd": dim_property(warehouse.source("property_history")),
        "gold.dim_roomtype_scd": dim_roomtype(warehouse.source("roomtype_history")),
    }


def build_key_timelines(
    *dims: DataFrame, fallback: Fallback = "earliest"
) -> dict[str, DataFrame]:
    """Build timelines that map each natural key and month to a dimension version, keyed by surrogate key column.

    The oldest version valid on the first day of the month is used. If none is valid, ``fallback`` applies.
    Versions are identified by surrogate key, except host versions, which use ``host_start`` (an input to that key's
    hash) because hosts have high cardinality and hashes don't compress in a shuffle.
    """
    timelines = {}
    for dim in dims:
        sk_column = get_surrogate_key_column(dim)
        versions = normalize_name_keys(dim)
        version_column = sk_column
        if sk_column == "host_sk":
            versions = versions.withColumn(_HOST_START_COLUMN, key_part("valid_from"))
            version_column = _HOST_START_COLUMN
        timelines[sk_column] = filter_to_month_starts(
            oldest_first_timeline(
                versions, NATURAL_KEYS[sk_column], [version_column], fallback
            )
        )
    return timelines


def build_versioned_fact(
    fact: DataFrame, timelines: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the surrogate keys from ``build_key_timelines`` to the monthly fact without duplicating rows.

    Stays and revenue are derived from other columns, so they are recomputed after the joins instead of shuffled.
    """
    measures = stay_measures()
    joined = normalize_name_keys(fact).drop(*measures)
    for sk_column, timeline in timelines.items():
        joined = join_timeline(joined, timeline, NATURAL_KEYS[sk_column], "month_start")
    row_key = surrogate_key("listing_id", "month_start").alias("listing_month_sk")
    host_key = F.when(
        F.col(_HOST_START_COLUMN).isNotNull(),
        surrogate_key("host_id", _HOST_START_COLUMN),
    )
    foreign_keys = [
        host_key.alias(sk_column) if sk_column == "host_sk" else sk_column
        for sk_column in timelines
    ]
    # Skip streaming micro-batches: they have no input files, and small timelines don't imply a small batch.
    if fact.inputFiles():
        joined = repartition_for_monthly_write(joined)
    return joined.withColumns(measures).select(
        row_key, "month_start", *foreign_keys, *_FACT_VALUE_COLUMNS
    )


def repartition_for_monthly_write(df: DataFrame) -> DataFrame:
    """Rebalance rows shuffled on another key, so that a write partitioned by month avoids many small files.

    Only small tables are reshuffled. A large table's tasks are already full, and each writes the months it holds.
    """
    return df.hint("rebalance", "month_start") if fits_one_task(df) else df


def get_surrogate_key_column(dim: DataFrame) -> str:
    return next(sk_column for sk_column in NATURAL_KEYS if sk_column in dim.columns)


def normalize_name_keys(df: DataFrame) -> DataFrame:
    """Trim and lowercase the name columns that the gold layer uses as natural keys."""
    return df.withColumns(
        {name: trim_and_lower(name) for name in _NAME_KEY_COLUMNS if name in df.columns}
    )


def _build_dim_from_intervals(
    history: DataFrame, sk_column: str, *attributes: str
) -> DataFrame:
    natural_key = NATURAL_KEYS[sk_column]
    version_key = surrogate_key(natural_key, "valid_from").alias(sk_column)
    return history.select(
        version_key,
        natural_key,
        *attributes,
        "valid_from",
        fill_open_end("valid_to").alias("valid_to")
    )


def _build_dim_from_snapshots(history: DataFrame, sk_column: str) -> DataFrame:
    """Build a dimension whose validity intervals run between consecutive snapshots.

    A natural key gets at most one version per snapshot run, so window partitions stay small at any listing volume.
    """
    natural_key = NATURAL_KEYS[sk_column]
    versions = history.select(
        natural_key, "first_seen_ts", F.col("snapshot_ts").alias("valid_from")
    )
    version_window = Window.partitionBy(natural_key).orderBy(
        F.asc_nulls_last("valid_from"), F.asc_nulls_last("first_seen_ts")
    )
    valid_to = fill_open_end(F.lead("valid_from").over(version_window))
    return versions.select(
        surrogate_key(natural_key, "valid_from").alias(sk_column),
        "*",
        valid_to.alias("valid_to"),
    )
