"""Declared schemas of the tables that the library reads. No schema is ever inferred."""

from collections.abc import Mapping

# The columns of a listings file, in stored order.
LISTING_COLUMNS = {
    "listing_id": "bigint",
    "scrape_id": "bigint",
    "scraped_date": "date",
    "host_id": "bigint",
    "host_name": "string",
    "host_since": "date",
    "host_is_superhost": "boolean",
    "host_neighbourhood": "string",
    "listing_neighbourhood": "string",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "int",
    "price": "decimal(18,2)",
    "has_availability": "boolean",
    "availability_30": "int",
    "number_of_reviews": "int",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_value": "double",
}

# The attributes that describe a host at a point in time.
HOST_PROFILE = ("host_name", "host_since", "host_is_superhost")

# The natural key of each history table.
HISTORY_KEYS = {
    "host_history": "host_id",
    "location_history": "host_neighbourhood",
    "property_history": "property_type",
    "roomtype_history": "room_type",
}

_PROVENANCE_COLUMNS = {"source_file": "string", "loaded_at": "timestamp_ntz"}
_VALIDITY_COLUMNS = {"snapshot_ts": "date", "valid_from": "date", "valid_to": "date"}

TABLE_COLUMNS = {
    "listings_raw": LISTING_COLUMNS | _PROVENANCE_COLUMNS,
    "listings_regional": LISTING_COLUMNS | _PROVENANCE_COLUMNS,
    "census_g01_raw": {"lga_code": "string", "payload": "string"} | _PROVENANCE_COLUMNS,
    "census_g02_raw": {"lga_code": "string", "payload": "string"} | _PROVENANCE_COLUMNS,
    "lga_code_raw": {"lga_code": "string", "lga_name": "string"} | _PROVENANCE_COLUMNS,
    "lga_suburb_raw": {"lga_name": "string", "suburb_name": "string"}
    | _PROVENANCE_COLUMNS,
    "host_history": {name: LISTING_COLUMNS[name] for name in ("host_id", *HOST_PROFILE)}
    | _VALIDITY_COLUMNS,
    "location_history": dict.fromkeys(
        ("host_neighbourhood", "lga_name", "suburb_name", "lga_code"), "string"
    )
    | _VALIDITY_COLUMNS,
    "property_history": {"property_type": "string", "first_seen_ts": "date"}
    | _VALIDITY_COLUMNS,
    "roomtype_history": {"room_type": "string", "first_seen_ts": "date"}
    | _VALIDITY_COLUMNS,
    "census_files": {"file_name": "string", "content": "string"},
    "drop_files": {
        "file_id": "bigint",
        "path": "string",
        "arrived_at": "timestamp_ntz",
        "header": "string",
    },
    "drop_lines": {"line_id": "bigint", "file_id": "bigint", "line": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def table_schema(name: str) -> str:
    return to_ddl(TABLE_COLUMNS[name])
