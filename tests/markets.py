"""Small synthetic source tables for tests."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayledger.schemas import HISTORY_KEYS, LISTING_COLUMNS, TABLE_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_PROVENANCE = {"source_file": "first.csv", "loaded_at": datetime(2020, 1, 1)}

_AREAS = [
    "Alder",
    "ALDER",
    " Alder",
    "Birché",
    "Cedar",
    "Dune",
    "Elm",
    "Fir",
    "Gorse",
    "Nowhere",
    "",
]
_SUBURBS = [
    "Oak Hill",
    "oak hill",
    "Oak Hill ",
    "Pine",
    "Pines",
    "Quay",
    "Réed",
    "Alder",
    "Birché",
    "Cedar",
    "Elm",
]
_HOST_NEIGHBOURHOODS = [
    *_SUBURBS,
    "Oak Hil",
    "Pins",
    "Reed",
    "Qu",
    "ポート",
    "Far Away",
    "",
]
_PROPERTY_TYPES = ["House", " house", "Café Loft", "CAFÉ LOFT", ""]
_ROOM_TYPES = ["Entire home", "ENTIRE HOME ", "Private room"]
_PRICES = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "99.99",
        "100",
        "100",
        "100",
        "100.25",
        "101",
        "110",
        "9999999.99",
    )
]
_VERSION_DAYS = [
    date(2020 + month // 12, month % 12 + 1, day)
    for month in range(0, 19, 3)
    for day in (1, 12)
]

# Raw CSV field values as suppliers might send them. Many are deliberately malformed.
_RAW_FIELD_VALUES = (
    *(
        "",
        "NaN",
        " NaT ",
        "7",
        " 7 ",
        "7.0",
        "7.5",
        "-3",
        "1e3",
        "99999999999",
        "12.345",
        "t",
        "FALSE",
        "yes",
    ),
    *(
        "2020-05-16",
        "2020-02-30",
        "5/6/2020",
        "31/04/2020",
        '"a, b"',
        '"say ""hi"""',
        '"8"',
        "plain",
    ),
)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write source tables as Parquet extracts. Missing provenance columns get defaults; other missing columns are null."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in TABLE_COLUMNS[name].items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist([_DEFAULT_PROVENANCE | row for row in rows], schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def make_listing_row(
    listing_id: int | None,
    scraped_on: str | None,
    price: float | None = 100,
    **overrides,
) -> dict:
    """Build a listing row that defaults to active with 20 booked nights."""
    row = {
        "listing_id": listing_id,
        "host_id": listing_id,
        "has_availability": True,
        "availability_30": 10,
    }
    row |= {
        "scraped_date": scraped_on and date.fromisoformat(scraped_on),
        "listing_neighbourhood": "Alder",
    }
    return (
        row | {"price": None if price is None else Decimal(f"{price:.2f}")} | overrides
    )


def month(offset: int, day: int = 10) -> str:
    """Return the ISO date for ``day`` of the month ``offset`` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, day).isoformat()


def write_edge_case_market(output_dir: Path, seed: int) -> str:
    """Write a market dataset with low-cardinality values, so that ties, duplicates and nulls are common.

    The data is skewed: one host has a third of the listings. History tables have overlaps, gaps and inverted intervals.
    """
    rng = random.Random(seed)

    def choice_or_null(values: Sequence, null_rate: float = 0.08):
        return None if rng.random() < null_rate else rng.choice(values)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 6)

    values_by_column = {
        "host_name": ["Ana", "ana", "Zoë"],
        "host_since": [date(2015, 1, 1), date(2015, 1, 1), date(2016, 1, 1)],
        "host_is_superhost": [True, False],
        "host_neighbourhood": _HOST_NEIGHBOURHOODS,
        "property_type": _PROPERTY_TYPES,
        "room_type": _ROOM_TYPES,
        "accommodates": [1, 2, 4],
        "price": _PRICES,
        "has_availability": [True, True, True, False],
        "availability_30": [-1, 0, 10, 10, 30, 45],
        "number_of_reviews": [0, 1, 5],
        "review_scores_rating": [math.nan, 80.0, 90.0, 93.5],
        "lga_name": _AREAS,
        "suburb_name": _SUBURBS,
        "lga_code": ["1", "2"],
        "first_seen_ts": _VERSION_DAYS[:3],
        "snapshot_ts": _VERSION_DAYS,
        "valid_from": _VERSION_DAYS,
        "valid_to": _VERSION_DAYS + [None] * 6,
    }

    def generate_row(table: str, **overrides) -> dict:
        return {
            name: choice_or_null(values_by_column[name])
            for name in TABLE_COLUMNS[table]
            if name in values_by_column
        } | overrides

    listings = []
    for listing_id in range(90):
        host_id = 0 if listing_id % 3 == 0 else rng.randrange(1, 70)
        area = choice_or_null(_AREAS)
        for month_offset in rng.choices(range(1, 18), k=rng.randrange(1, 28)):
            load_date = date.fromisoformat(
                month(month_offset + rng.choice([1, 1, 1, 4]), 3)
            )
            ids = {
                "listing_id": choice_or_null([listing_id], 0.03),
                "host_id": choice_or_null([host_id] * 60 + [host_id + 1], 0.03),
            }
            provenance = {
                "scraped_date": choice_or_null(
                    [date.fromisoformat(month(month_offset, day)) for day in (1, 12)],
                    0.03,
                ),
                "source_file": rng.choice(["", "data/listings/north/"])
                + f"{load_date - timedelta(9):%m_%Y}.csv",
                "loaded_at": datetime(load_date.year, load_date.month, load_date.day),
            }
            listings.append(
                generate_row(
                    "listings_raw",
                    listing_neighbourhood=choice_or_null([area], 0.02),
                    **ids,
                    **provenance,
                )
            )

    key_values = {
        "host_id": range(60),
        "host_neighbourhood": _HOST_NEIGHBOURHOODS,
        "property_type": _PROPERTY_TYPES[:4],
    }
    key_values["room_type"] = _ROOM_TYPES
    history_tables = {
        table: [
            generate_row(table, **{key: rng.choice(key_values[key])})
            for _ in range(4 * len(key_values[key]))
        ]
        for table, key in HISTORY_KEYS.items()
    }

    def generate_census_rows(**fields: Sequence) -> list[dict]:
        codes = ["LGA1", "LGA2", "LGA2", "3", "AL4", "LGA5", "LGA6", "LGA7", "LGA9"]
        payloads = [
            {name: choice_or_null([*values, "n/a"]) for name, values in fields.items()}
            for _ in codes
        ]
        records = [
            {"lga_code": code, "payload": json.dumps(payload)}
            for code, payload in zip(codes, payloads)
        ]
        return [*records, {"lga_code": "LGA1", "payload": "{unreadable"}]

    lga_names = [
        "Alder",
        "BIRCHÉ",
        "Cedar",
        "Dune",
        "Elm",
        " Fir",
        "Cedar",
        "Gorse",
        None,
    ]
    tables = {
        "listings_raw": listings,
        "lga_code_raw": [
            {"lga_code": str(code), "lga_name": name}
            for code, name in enumerate(lga_names, 1)
        ]
        + [{"lga_name": "Nowhere"}],
        "lga_suburb_raw": [generate_row("lga_suburb_raw") for _ in range(22)],
        "census_g01_raw": generate_census_rows(
            Total_persons_P=[0, 900, 1500, 2700],
            Age_25_34_yr_P=[90, 120.25, 300],
            Constant=[1] * 9,
        ),
        "census_g02_raw": generate_census_rows(
            Median_age_persons=[29, 31, 35.45, 38, 40, 47],
            Average_household_size=[1.9, 2.2, 2.345, 2.6, 3.1],
            Median_mortgage_repay_monthly=[150, 250, 499.95, 800, 1000, 2000],
        ),
        **history_tables,
    }
    return write_tables(
        output_dir,
        **{name: add_duplicates(rows) for name, rows in tables.items()},
        **_generate_drop_tables(rng),
    )


def _generate_drop_tables(rng: random.Random) -> dict[str, list[dict]]:
    relative_paths = [
        "north/05_2020.csv",
        "north/05_2020.csv",
        "13_2019.CSV",
        "extra.csv",
        "Archive/06_2020.csv",
        "6_2020.csv",
    ]
    column_names = [
        *LISTING_COLUMNS,
        " PRICE ",
        '"Host_Id"',
        "neighbourhood_cleansed",
        "colour",
        "",
    ]
    files, lines = [], []
    for file_id in range(16):
        header = rng.sample(column_names, rng.randrange(2, len(column_names)))
        path = f"data/listings/{rng.choice(relative_paths)}"
        arrived_at = datetime(2021, 8, rng.choice([1, 2]))
        files.append(
            {
                "file_id": file_id,
                "path": path,
                "arrived_at": arrived_at,
                "header": ",".join(header),
            }
        )
        for _ in range(rng.choice([0, 1, 12, 12])):
            fields = rng.choices(
                _RAW_FIELD_VALUES, k=len(header) + rng.choice([0, 0, 0, 0, -1, 1])
            )
            line = rng.choice(
                [",".join(fields)] * 8 + ["", " ", f'{fields[0]},"cut, off']
            )
            lines.append({"line_id": len(lines), "file_id": file_id, "line": line})
    files.append(
        {
            "file_id": 99,
            "path": "data/listings/09_2021.csv",
            "arrived_at": datetime(2021, 9, 1),
            "header": "",
        }
    )
    return {"drop_files": files, "drop_lines": lines}
