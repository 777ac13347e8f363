"""Test ingestion from files on disk. The records are synthetic, and some are deliberately malformed."""

import json
import os
from dataclasses import replace
from datetime import datetime

import pytest
from stayledger.ingest.queries import redelivery_changes
from stayledger.plans.initial_load import load_bronze
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming.drops import ingest_arrivals
from tests.markets import make_listing_row, write_tables
from tests.support import day, write_drop_file, list_file_names, stopping

MAY = "data/listings/north/05_2020.csv"
JUNE = "data/listings/north/06_2020.csv"
TRUNCATED_LINE = '9,"cut off'


@pytest.fixture
def root(tmp_path):
    return tmp_path / "drop"


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("load", [ingest_arrivals])
def test_load_preserves_lines_with_special_characters(warehouse, root, load):
    names = [
        "A\uffffB",
        "\uffff",
        "\0A\0B",
        "#A",
        "A\\",
        " A\tB ",
        "A\x85B\u2028C",
        "host_name",
    ]
    write_drop_file(
        root,
        MAY,
        "host_name,listing_id",
        *(f"{name},{listing_id}" for listing_id, name in enumerate(names)),
    )
    write_drop_file(root, JUNE, "host_name,listing_id", "host_name,listing_id")
    assert collect_sorted_rows(load(warehouse, root), "listing_id", "host_name") == [
        *enumerate(names),
        (None, "host_name"),
    ]


@pytest.mark.parametrize("load", [ingest_arrivals])
def test_redelivered_file_replaces_existing_rows_unless_it_has_no_valid_rows(
    spark, tmp_path, root, load
):
    existing_rows = [
        make_listing_row(listing_id, None, source_file=path)
        for listing_id, path in enumerate([MAY, JUNE, "05_2020.csv"])
    ]
    warehouse = Warehouse.sandbox(
        spark, write_tables(tmp_path / "extracts", listings_raw=existing_rows)
    )
    write_drop_file(root, MAY, "listing_id", "10", "11")
    write_drop_file(root, JUNE, "listing_id,host_name", TRUNCATED_LINE)
    load(warehouse, root)
    write_drop_file(root, MAY, "neighbourhood_cleansed,listing_id", "Elm,12")
    write_drop_file(root, JUNE)

    rows = collect_sorted_rows(
        load(warehouse, root), "listing_id", "listing_neighbourhood", "source_file"
    )
    assert rows == [(1, "Alder", JUNE), (12, "Elm", MAY), (2, "Alder", "05_2020.csv")]
    assert (
        list_file_names(root)
        == list_file_names(root / "data/listings/archive")
        == 2 * ["05_2020.csv"] + 2 * ["06_2020.csv"]
    )


def test_stream_ingests_file_with_old_modification_time(warehouse, root):
    write_drop_file(root, JUNE, "listing_id", "2")
    ingest_arrivals(warehouse, root)
    write_drop_file(root, MAY, "listing_id", "1")
    os.utime(root / MAY, (1_000_000_000, 1_000_000_000))
    assert collect_sorted_rows(ingest_arrivals(warehouse, root), "listing_id") == [
        (1,),
        (2,),
    ]


def test_initial_load_without_files_creates_five_empty_tables(warehouse, root):
    assert load_bronze(warehouse, root).isEmpty()
    assert len(warehouse.table_names()) == 5


def test_initial_load_is_idempotent_across_restarts(warehouse, root):
    write_drop_file(root, "data/listings/a.csv", "listing_id", "1", "1")
    write_drop_file(
        root, "data/census/lga_code.csv", "LGA_NAME,lga_code_2016", '" Alder, East",007'
    )
    write_drop_file(root, "data/census/read_me.txt", "stray")
    for directory in ("listings", "census"):
        with stopping(lambda target: f"{directory}/archive" in target):
            load_bronze(warehouse, root)
    assert collect_sorted_rows(load_bronze(warehouse, root), "*") == [
        ("lga_code", "lga_code.csv", 1),
        ("listings", "a.csv", 2),
    ]
    assert collect_sorted_rows(
        warehouse.source("lga_code_raw"), "lga_code", "lga_name"
    ) == [("007", " Alder, East")]
    assert (root / "data/census/read_me.txt").exists()


def test_redelivery_is_diffed_against_stored_rows_from_same_path(spark, tmp_path):
    null_fields = dict.fromkeys(
        ["host_id", "has_availability", "availability_30", "listing_neighbourhood"]
    )
    listings = [
        make_listing_row(listing_id, "2020-05-10", source_file=MAY, **null_fields)
        for listing_id in (1, 2, 3)
    ]
    drop_file = {
        "file_id": 1,
        "path": MAY,
        "arrived_at": datetime(2021, 1, 1),
        "header": "listing_id,scraped_date,price",
    }
    lines = [
        "1,2020-05-10,100",
        "2,2020-05-10,101",
        "4,2020-05-10,100",
        "5,2020-05-10,100",
        TRUNCATED_LINE,
    ]
    lines = [
        {"line_id": line_id, "file_id": 1, "line": line}
        for line_id, line in enumerate(lines)
    ]
    source_dir = write_tables(
        tmp_path, listings_raw=listings, drop_files=[drop_file], drop_lines=lines
    )
    changes = redelivery_changes(spark, source_dir).first().asDict()
    assert changes == {"path": MAY, "added": 2, "removed": 1, "changed": 1, "same": 1}
