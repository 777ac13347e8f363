"""Publish the warehouse to the Spark catalog so that any session can query it by name.

Models and histories are registered as external tables over their current directories only, and marts as views.
Visibility follows the catalog: within the application by default, and across applications with a metastore.
"""

import threading
from importlib.resources import files
from string import Template

from pyspark.sql import SparkSession

from stayledger.models.marts import AREA_KEYS, LISTING_TYPE_KEYS
from stayledger.plans.staleness import update_whole
from stayledger.schemas import HISTORY_KEYS
from stayledger.session import run_concurrently
from stayledger.sources.table import UNPARTITIONED_KEY, Table
from stayledger.sources.warehouse import Warehouse

MODELS = {
    "bronze": (
        "bronze_listings",
        "bronze_lga_suburbs",
        "bronze_lga_codes",
        "bronze_census_g01",
        "bronze_census_g02",
    ),
    "silver": (
        "listings_clean",
        "fact_listings_monthly",
        "dim_hosts",
        "dim_location",
        "dim_property",
        "dim_roomtype",
    ),
    "gold": (
        "dim_host_scd",
        "dim_location_scd",
        "dim_property_scd",
        "dim_roomtype_scd",
        "fact_listings_monthly_scd",
    ),
    "snapshots": tuple(HISTORY_KEYS),
}

# All warehouses in an application share the same catalog names. Holding this lock blocks others from publishing.
PUBLISH_LOCK = threading.RLock()

# Table property recording the warehouse table and version that a catalog entry points to.
_STATE_PROPERTY = "stayledger.state"


def publish_warehouse(warehouse: Warehouse) -> None:
    """Register the current version of each table in ``MODELS`` in the catalog, along with the mart views.

    Stale entries are fully replaced and up-to-date ones are skipped. No data is deleted. Raises ``FileExistsError``
    if one of the names belongs to a table that was not published from a warehouse.
    """
    spark = warehouse.spark

    def copy_history(name: str) -> None:
        # A history has one directory per snapshot, which a catalog table can't span without exposing an extra column.
        update_whole(
            warehouse.table(f"snapshots.{name}"),
            warehouse.source_edition(name),
            warehouse.source(name),
        )

    run_concurrently(spark, copy_history, HISTORY_KEYS)
    table_names = [
        f"{schema}.{model}" for schema, models in MODELS.items() for model in models
    ]
    with PUBLISH_LOCK:
        for schema in MODELS:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_literal(warehouse.uri(f'catalog.{schema}'))}"
            )
        built_tables = [name for name in table_names if warehouse.table(name).exists()]
        run_concurrently(
            spark,
            lambda name: _register_table(
                name, warehouse.table(name), warehouse.uri(name)
            ),
            built_tables,
        )
        for name in set(table_names) - set(built_tables):
            if _get_published_state(spark, name):
                spark.sql(f"DROP TABLE {name}")
        for name, statement in _build_mart_view_sql().items():
            spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {statement}")


def count_published_rows(spark: SparkSession) -> dict[tuple[str, str, str], int]:
    """Return the row counts currently visible to SQL in this session, keyed by schema, name and type (table or view)."""
    relations = []
    for schema in MODELS:
        views = {row.viewName for row in spark.sql(f"SHOW VIEWS IN {schema}").collect()}
        for row in (
            spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").collect()
        ):
            relations.append(
                (schema, row.tableName, "view" if row.tableName in views else "table")
            )
    statements = [
        f"SELECT count(*) FROM {schema}.{name}" for schema, name, _ in relations
    ]
    return dict(
        zip(
            relations,
            run_concurrently(
                spark, lambda statement: spark.sql(statement).first()[0], statements
            ),
        )
    )


def _register_table(name: str, table: Table, uri: str) -> None:
    spark, version = table.spark, table.version()
    current_state, published_state = f"{uri}#{version.number}", _get_published_state(
        spark, name
    )
    if current_state == published_state:
        return
    staging_name = f"{name}_draft"
    if _get_published_state(spark, staging_name):
        spark.sql(f"DROP TABLE {staging_name}")

    locations = {
        partition: _quote_sql_literal(f"{uri}/data/{folder}")
        for partition, (folder,) in version.folders.items()
    }
    create_sql = f"CREATE TABLE {staging_name} ({table.schema().toNullable().toDDL()}) USING parquet"
    create_sql += (
        f" TBLPROPERTIES ('{_STATE_PROPERTY}' = {_quote_sql_literal(current_state)})"
    )
    if UNPARTITIONED_KEY in locations:
        spark.sql(f"{create_sql} LOCATION {locations[UNPARTITIONED_KEY]}")
    else:
        source_files = version.progress.get("files")
        partition_col, partition_values = (
            ("month_start", {})
            if source_files is None
            else ("source_file", source_files)
        )
        spark.sql(
            f"{create_sql} PARTITIONED BY ({partition_col}) LOCATION {_quote_sql_literal(f'{uri}/data')}"
        )
        path_by_value = {
            _quote_sql_literal(partition_values.get(partition, partition)): path
            for partition, path in locations.items()
        }
        if specs := [
            f"PARTITION ({partition_col} = {value}) LOCATION {path}"
            for value, path in path_by_value.items()
        ]:
            spark.sql(f"ALTER TABLE {staging_name} ADD {' '.join(specs)}")
    if published_state:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def _get_published_state(spark: SparkSession, name: str) -> str | None:
    """Return a table's published state, if any. Only published tables are ever dropped; being external, they own no files."""
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _STATE_PROPERTY not in properties:
        raise FileExistsError(
            f"the catalog has a table {name} that wasn't published from a warehouse"
        )
    return properties[_STATE_PROPERTY]


def _build_mart_view_sql() -> dict[str, str]:
    views_dir = files("stayledger.models") / "views"
    render_segment_mart = Template(
        (views_dir / "segment_mart.sql").read_text()
    ).substitute
    return {
        "mart_listing_neighbourhood": render_segment_mart(
            segment=", ".join(AREA_KEYS),
            superhost_rate="superhosts_per_host * 100",
            total_stays="active_stays",
        ),
        "mart_property_type": render_segment_mart(
            segment=", ".join(LISTING_TYPE_KEYS),
            superhost_rate="superhosts_per_host DIV 100",
            total_stays="stays",
        ),
        "mart_host_neighbourhood": (views_dir / "host_mart.sql").read_text(),
    }


def _quote_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Escaping the brace prevents Spark's ``${...}`` variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )
