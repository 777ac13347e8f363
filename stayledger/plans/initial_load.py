"""Initial load of an empty warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.ingest.census import CENSUS_FILES, CensusFile, load_census_file
from stayledger.ingest.listings import FIRST_LOAD, load_listings
from stayledger.operators.joins import union_all
from stayledger.session import run_concurrently
from stayledger.sources.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse,
    landing_root: str,
    census_files: Sequence[CensusFile] = CENSUS_FILES,
) -> DataFrame:
    """Load the listing files, then the four census and geography files. Return row counts per table and source file."""
    tables = {"listings": load_listings(warehouse, landing_root, FIRST_LOAD)}
    census_dfs = run_concurrently(
        warehouse.spark,
        lambda file: load_census_file(warehouse, landing_root, file),
        census_files,
    )
    tables |= {
        file.table.removesuffix("_raw"): df
        for file, df in zip(census_files, census_dfs)
    }
    lineage_df = union_all(
        df.select(F.lit(name).alias("table_name"), "source_file")
        for name, df in tables.items()
    )
    return lineage_df.groupBy("table_name", "source_file").agg(
        F.count("*").alias("row_count")
    )
