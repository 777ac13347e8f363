"""Extract metrics from census payloads and look them up by LGA name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.keys import strip_lga_prefix, trim_and_upper
from stayledger.functions.numbers import parse_number

# The payload keys that the analyses use: two from G01 (person counts) and three from G02 (medians and averages).
RESIDENTS = "Total_persons_P"
AGED_25_TO_34 = "Age_25_34_yr_P"
MEDIAN_AGE = "Median_age_persons"
HOUSEHOLD_SIZE = "Average_household_size"
MONTHLY_MORTGAGE = "Median_mortgage_repay_monthly"


def extract_numeric_fields(census: DataFrame, **fields: str) -> DataFrame:
    """Select the unprefixed ``lga_code`` and the given payload fields. Non-numeric values become null."""
    value_columns = [
        parse_number(F.col("fields")[field]).alias(name)
        for name, field in fields.items()
    ]
    return _parse_census(census).select("lga_code", *value_columns)


def build_lga_code_lookup(codes: DataFrame) -> DataFrame:
    """Return ``lga_key`` (the uppercased, untrimmed name) and ``lga_code`` for every row of the LGA list."""
    return codes.select(F.upper("lga_name").alias("lga_key"), "lga_code")


def census_metrics_by_lga(
    codes: DataFrame, census: DataFrame, **fields: str
) -> DataFrame:
    """Return one row per normalized ``lga_name`` with the maximum value of each given field."""
    return _aggregate_max_by_lga(
        codes, extract_numeric_fields(census, **fields), [], list(fields)
    )


def all_census_metrics_by_lga(codes: DataFrame, census: DataFrame) -> DataFrame:
    """Like ``census_metrics_by_lga``, but for all numeric fields, in long format (``lga_name``, ``field``, ``value``)."""
    return _aggregate_max_by_lga(
        codes,
        explode_payload_fields(_normalize_lga_codes(census)).dropna(subset="value"),
        ["field"],
        ["value"],
    )


def explode_payload_fields(census: DataFrame) -> DataFrame:
    """Explode each payload into one row per key: ``lga_code``, ``field``, numeric ``value`` and ``source_file``."""
    entries = census.select(
        "lga_code", F.explode(_parse_payload()).alias("field", "value"), "source_file"
    )
    return entries.withColumn("value", parse_number(F.col("value")))


def _aggregate_max_by_lga(
    codes: DataFrame,
    records: DataFrame,
    group_keys: list[str],
    value_columns: list[str],
) -> DataFrame:
    max_exprs = [F.max(column).alias(column) for column in value_columns]
    lgas = codes.select(
        trim_and_upper("lga_name").alias("lga_name"), "lga_code"
    ).dropna()
    max_per_code = records.groupBy("lga_code", *group_keys).agg(*max_exprs)
    return (
        lgas.join(max_per_code, "lga_code")
        .groupBy("lga_name", *group_keys)
        .agg(*max_exprs)
    )


def _normalize_lga_codes(census: DataFrame) -> DataFrame:
    return census.withColumn("lga_code", strip_lga_prefix("lga_code"))


def _parse_census(census: DataFrame) -> DataFrame:
    return _normalize_lga_codes(census).withColumn("fields", _parse_payload())


def _parse_payload() -> Column:
    return F.from_json("payload", "map<string,string>")
