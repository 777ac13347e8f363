"""The silver layer: typed listings, the monthly fact and the current state of the four dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.dates import month_start
from stayledger.functions.keys import trim_and_lower, trim_and_upper
from stayledger.functions.measures import stay_measures
from stayledger.functions.numbers import nan_to_null
from stayledger.operators.joins import lookup_join
from stayledger.operators.latest import max_row_per_key
from stayledger.schemas import HOST_PROFILE, LISTING_COLUMNS
from stayledger.settings import AS_OF

_FACT_ATTRIBUTES = (
    "host_id",
    "listing_neighbourhood",
    "host_neighbourhood",
    "property_type",
    "room_type",
    "has_availability",
    "availability_30",
    "price",
    "review_scores_rating",
    "accommodates",
)

# Deduplication keeps the record that sorts highest by these columns for each listing and month.
_DEDUP_ORDER = (
    "scraped_date",
    "loaded_at",
    "price",
    "availability_30",
    "has_availability",
    "host_id",
    "host_is_superhost",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "number_of_reviews",
    "review_scores_rating",
)


def clean_listings(
    bronze: DataFrame, as_of: date = AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast listing records to their declared types, passing through any extra columns in ``keep``.

    A null ``scraped_date`` defaults to ``as_of``. The record's ``valid_from`` and ``month_start`` stay
    null, so an imputed date never starts a dimension version.
    """
    casts = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in LISTING_COLUMNS.items()
    ]
    return bronze.selectExpr(*casts, "source_file", *keep).withColumns(
        {
            "scraped_date": F.coalesce("scraped_date", F.lit(as_of)),
            "valid_from": F.col("scraped_date"),
            "month_start": month_start("scraped_date"),
        }
    )


def build_monthly_fact(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every listing record with its month, estimated stays, estimated revenue and any columns in ``keep``."""
    month = month_start("scraped_date").alias("month_start")
    return listings.select(
        "listing_id", month, *_FACT_ATTRIBUTES, *alias_columns(**stay_measures()), *keep
    )


def listing_month_latest(raw: DataFrame, up_to: str | None = None) -> DataFrame:
    """Deduplicate to the latest cleaned record per listing and month; ``source_rows`` counts the input records.

    Pass ``up_to`` to drop the columns that follow it in the tie-break order. They can't affect the
    earlier columns, and pruning them reduces shuffle size.
    """
    order_columns = (
        _DEDUP_ORDER[: _DEDUP_ORDER.index(up_to) + 1] if up_to else _DEDUP_ORDER
    )
    cleaned = raw.filter(
        F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()
    ).withColumns(
        {
            "month_start": month_start("scraped_date"),
            "listing_neighbourhood": trim_and_upper("listing_neighbourhood"),
            "property_type": trim_and_lower("property_type"),
            "room_type": trim_and_lower("room_type"),
            "review_scores_rating": nan_to_null("review_scores_rating"),
        }
    )
    latest = max_row_per_key(
        cleaned, ["listing_id", "month_start"], order_columns, source_rows=F.count("*")
    )
    value_columns = [column for column in order_columns if column != "loaded_at"]
    return latest.select(
        "listing_id",
        "month_start",
        *value_columns,
        *alias_columns(**stay_measures()),
        "source_rows",
    )


def dim_hosts(listings: DataFrame) -> DataFrame:
    """Return each host's distinct profiles with their last-seen dates."""
    profiles = listings.filter(F.col("host_id").isNotNull()).groupBy(
        "host_id", *HOST_PROFILE
    )
    return profiles.agg(F.max("valid_from").alias("snapshot_ts"))


def dim_location(
    listings: DataFrame, suburbs: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join each host neighbourhood to every matching suburb, LGA and LGA code, ignoring case."""
    neighbourhoods = (
        listings.filter(F.col("host_neighbourhood").isNotNull())
        .groupBy("host_neighbourhood")
        .agg(F.max("valid_from").alias("snapshot_ts"))
        .withColumn("suburb_key", F.lower("host_neighbourhood"))
    )
    suburb_lookup = (
        suburbs.select("lga_name", "suburb_name")
        .distinct()
        .withColumns(
            {"suburb_key": F.lower("suburb_name"), "lga_key": F.lower("lga_name")}
        )
    )
    code_lookup = codes.select(
        F.lower("lga_name").alias("lga_key"), "lga_code"
    ).distinct()
    joined = lookup_join(
        lookup_join(neighbourhoods, suburb_lookup, ["suburb_key"]),
        code_lookup,
        ["lga_key"],
    )
    return joined.select(
        "host_neighbourhood", "lga_name", "suburb_name", "lga_code", "snapshot_ts"
    )


def dim_property(listings: DataFrame) -> DataFrame:
    """Return each unnormalized property type with its first-seen and last-seen dates."""
    return _aggregate_first_last_seen(listings, "property_type")


def dim_roomtype(listings: DataFrame) -> DataFrame:
    """Return each unnormalized room type with its first-seen and last-seen dates."""
    return _aggregate_first_last_seen(listings, "room_type")


def build_dimensions(
    listings: DataFrame, suburbs: DataFrame, codes: DataFrame
) -> dict[str, DataFrame]:
    """Build the four dimensions from cleaned listings, keyed by table name."""
    return {
        "silver.dim_hosts": dim_hosts(listings),
        "silver.dim_location": dim_location(listings, suburbs, codes),
        "silver.dim_property": dim_property(listings),
        "silver.dim_roomtype": dim_roomtype(listings),
    }


def _aggregate_first_last_seen(listings: DataFrame, column: str) -> DataFrame:
    grouped = listings.filter(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(
        *alias_columns(
            first_seen_ts=F.min("valid_from"), snapshot_ts=F.max("valid_from")
        )
    )
