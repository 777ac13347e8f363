"""Models derived on the fly from the source tables, for queries that don't need them materialized."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.models import silver, star
from stayledger.settings import AS_OF, Period
from stayledger.sources.warehouse import Warehouse

LATEST_BY_MONTH_TABLE = "silver.latest_by_month"


class DerivedModels:
    """Lazy DataFrames over a warehouse. Each source table is pinned to its snapshot at first read."""

    def __init__(self, warehouse: Warehouse, as_of: date):
        self._warehouse = warehouse
        self.source = cache(warehouse.source)
        self.as_of = as_of

    def raw(self, period: Period | None = None) -> DataFrame:
        """Return raw listing records, filtered to the months of ``period`` if given. Undated records are always kept."""
        raw = self.source("listings_raw")
        scraped_date = F.col("scraped_date")
        if period is None:
            return raw
        return raw.filter(
            scraped_date.isNull()
            | scraped_date.between(period.first_day, F.last_day(F.lit(period.last_day)))
        )

    def suburbs(self) -> DataFrame:
        return self.source("lga_suburb_raw")

    def codes(self) -> DataFrame:
        return self.source("lga_code_raw")

    def g01(self) -> DataFrame:
        return self.source("census_g01_raw")

    def g02(self) -> DataFrame:
        return self.source("census_g02_raw")

    def clean(self, period: Period | None = None) -> DataFrame:
        return silver.clean_listings(self.raw(period), self.as_of)

    def fact(self, period: Period | None = None) -> DataFrame:
        return silver.build_monthly_fact(self.clean(period))

    def latest(
        self, period: Period | None = None, up_to: str | None = None
    ) -> DataFrame:
        """Return the latest row per listing and month, reusing the stored table unless a listings load made it stale."""
        stored = self._warehouse.table(LATEST_BY_MONTH_TABLE)
        if stored.version().progress.get("raw") != self._warehouse.source_edition(
            "listings_raw"
        ):
            return silver.listing_month_latest(self.raw(period), up_to)
        return (
            stored.read().filter(period.contains("month_start"))
            if period
            else stored.read()
        )

    def dim_host(self) -> DataFrame:
        return star.dim_host(self.source("host_history"))

    def dim_location(self) -> DataFrame:
        return star.dim_location(self.source("location_history"))


def load_models(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DerivedModels:
    """Return the derived models for ``source_dir``, which is a warehouse or a directory of extracts."""
    return DerivedModels(Warehouse(spark, source_dir), as_of)
