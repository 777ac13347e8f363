"""Build the eight report tables that answer the five business questions."""

from datetime import date

from pyspark.sql import DataFrame

from stayledger.analysis import areas, demographics, hosts, mortgages
from stayledger.models import marts
from stayledger.models.derived import DerivedModels
from stayledger.plans.counts import row_counts
from stayledger.session import materialize
from stayledger.settings import Period
from stayledger.sources.warehouse import Warehouse


def write_report(warehouse: Warehouse, period: Period, as_of: date) -> DataFrame:
    """Overwrite the tables in the ``report`` layer and return their row counts.

    All tables are computed from the same snapshot of the source tables. Each table's part files store its rows in
    ranked order.
    """
    models = DerivedModels(warehouse, as_of)
    fact = models.fact(period)
    lga_codes = models.codes()
    g02 = models.g02()
    host_mart = marts.host_mart(fact, models.dim_location())
    area_mart = materialize(
        marts.area_revenue(models.fact(), models.dim_host()), "area-revenue"
    )

    def write(**tables: DataFrame) -> dict[str, DataFrame]:
        stored_tables = warehouse.write_all(
            {f"report.{name}": df for name, df in tables.items()}
        )
        return dict(zip(tables, stored_tables.values()))

    report_tables = write(
        top_bottom_lga_demographics=demographics.get_top_and_bottom_lgas(
            host_mart, lga_codes, models.g01(), g02, period
        ),
        age_revenue_points=demographics.get_age_revenue_points(
            area_mart, models.suburbs(), lga_codes, g02
        ),
        best_listing_type=areas.get_top_listing_types_in_top_areas(
            area_mart, fact, period
        ),
        multi_listing_hosts=hosts.multi_listing_hosts(models.raw()),
        single_listing_hosts=hosts.count_single_listing_hosts(fact, period),
        mortgage_coverage=mortgages.compute_mortgage_coverage(
            fact, lga_codes, g02, period
        ),
    )
    report_tables |= write(
        age_revenue_correlation=demographics.fit_age_revenue_regression(
            report_tables["age_revenue_points"]
        ),
        multi_listing_host_split=hosts.count_hosts_by_area_spread(
            report_tables["multi_listing_hosts"]
        ),
    )
    return row_counts(report_tables, "analysis_name")
