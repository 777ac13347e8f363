"""Tests that compare as-of joins with a brute-force search over all versions."""

import random
from collections import namedtuple
from datetime import date, timedelta

import pytest

from stayledger.operators.timeline import (
    join_timeline,
    newest_first_timeline,
    oldest_first_timeline,
    filter_to_month_starts,
)
from stayledger.session import create_local_dataframe
from tests.comparison import assert_same_rows

Version = namedtuple("Version", "key valid_from valid_to tag")

DAYS = [
    date(2020, month, 1) + timedelta(offset)
    for month in range(1, 6)
    for offset in (-1, 0, 1)
]
ROWS = [(key, as_of) for key in [*range(81), None] for as_of in [*DAYS, None]]


def random_versions() -> list[Version]:
    rng = random.Random(6)
    boundary_dates = [*DAYS[2:-2], None, None]
    return [
        Version(rng.randrange(80), *rng.choices(boundary_dates, k=2), rng.randrange(99))
        for _ in range(320)
    ]


VERSIONS = random_versions()


def join(spark, rows, make_timeline):
    versions_df = create_local_dataframe(
        spark, VERSIONS, "key int, valid_from date, valid_to date, tag int"
    )
    return join_timeline(
        create_local_dataframe(spark, rows, "key int, day date"),
        make_timeline(versions_df),
        "key",
        "day",
    ).collect()


def get_candidate_versions(key, as_of):
    """Return all versions of ``key``, those starting on or before ``as_of``, and those effective on that date."""
    key_versions = [version for version in VERSIONS if version.key == key and as_of]
    started = [
        version
        for version in key_versions
        if version.valid_from and version.valid_from <= as_of
    ]
    return (
        key_versions,
        started,
        [version for version in started if as_of < (version.valid_to or date.max)],
    )


def expected_oldest_tag(key, as_of, fallback):
    key_versions, started, effective = get_candidate_versions(key, as_of)
    if fallback == "latest_prior" and started and not effective:
        return max(started, key=lambda version: (version.valid_from, version.tag)).tag
    return min(
        (
            (version.valid_from or date.max, version.tag)
            for version in effective or key_versions
        ),
        default=(0, None),
    )[1]


@pytest.mark.parametrize("fallback", ["earliest", "latest_prior"])
def test_oldest_first_timeline_selects_oldest_effective_version(spark, fallback):
    actual = join(
        spark,
        ROWS,
        lambda versions_df: oldest_first_timeline(
            versions_df, "key", ["tag"], fallback
        ),
    )
    assert_same_rows(
        actual, [(*row, expected_oldest_tag(*row, fallback)) for row in ROWS]
    )


def test_filtered_timeline_preserves_matches_on_month_starts(spark):
    rows = [(key, as_of) for key, as_of in ROWS if as_of and as_of.day == 1]
    actual = join(
        spark,
        rows,
        lambda versions_df: filter_to_month_starts(
            oldest_first_timeline(versions_df, "key", ["tag"])
        ),
    )
    assert_same_rows(
        actual, [(*row, expected_oldest_tag(*row, "earliest")) for row in rows]
    )


def test_newest_first_timeline_selects_newest_effective_version(spark):
    def get_expected_match(key, as_of):
        key_versions, started, effective = get_candidate_versions(key, as_of)
        dated = [version for version in key_versions if version.valid_from]
        for match_type, versions in (
            ("in_force", effective),
            ("latest_prior", started),
            ("earliest", dated),
        ):
            if versions:
                return (
                    match_type,
                    min(
                        versions,
                        key=lambda version: (
                            abs(version.valid_from - as_of),
                            -version.tag,
                        ),
                    ).tag,
                )
        return None, None

    actual = join(
        spark,
        ROWS,
        lambda versions_df: newest_first_timeline(versions_df, "key", ["tag"]),
    )
    assert_same_rows(actual, [(*row, *get_expected_match(*row)) for row in ROWS])
