import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.operators.components import connected_components
from stayledger.operators.joins import (
    ROWS_PER_LANE_SETTING,
    fits_broadcast,
    lookup_join,
)
from stayledger.operators.ranking import filter_rankable, top_and_bottom
from stayledger.operators.series import forward_fill_months
from stayledger.operators.similarity import edit_distance_join
from stayledger.session import materialize, create_local_dataframe
from tests.comparison import assert_same_rows
from tests.support import configured, day

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_splits_skewed_key_across_tasks_without_losing_rows(spark, how):
    join_key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 3 > 0, F.col("id"))
    skewed_df = spark.range(0, 4000, numPartitions=16).withColumn("key", join_key)
    lookup_df = create_local_dataframe(
        spark, [(7, "a"), (11, "b"), (11, "c"), (None, "d")], "key int, value string"
    )
    with configured(
        spark,
        NO_BROADCAST_CONF
        | {ROWS_PER_LANE_SETTING: "100", "spark.sql.shuffle.partitions": "16"},
    ):
        joined = (
            lookup_join(skewed_df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows(
        (row[:3] for row in joined),
        skewed_df.join(lookup_df, "key", how).select("id", "key", "value").collect(),
    )
    assert max(Counter(row.task for row in joined if row.key == 7).values()) <= 2000 / 3


def test_broadcast_requires_known_size_within_threshold(spark):
    materialized_df = materialize(spark.range(100), "lookup")
    assert fits_broadcast(materialized_df)
    assert not fits_broadcast(spark.range(100))
    for threshold in ("-1", "100b"):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert not fits_broadcast(materialized_df)


def test_null_measure_ranks_highest_unless_ignored(spark):
    df = create_local_dataframe(
        spark, zip("ABCDEFG", [10, None, 30, 20, 5, 1, 15]), "name string, measure int"
    )

    def get_top_and_bottom_names(null_policy):
        ranked = top_and_bottom(
            filter_rankable(df, "measure", null_policy), "measure", 3
        ).collect()
        return [
            "".join(sorted(row.name for row in ranked if row.is_top == is_top))
            for is_top in (True, False)
        ]

    assert get_top_and_bottom_names("highest") == ["BCD", "AEF"]
    assert get_top_and_bottom_names("ignore") == ["CDG", "AEF"]


def test_missing_months_are_forward_filled(spark):
    rows = [(1, day("2020-11-01"), "a"), (1, day("2021-02-01"), "b")]
    series_df = create_local_dataframe(
        spark, rows, "key int, month_start date, value string"
    )
    filled = sorted(
        forward_fill_months(
            series_df, ["key"], until=F.lit(day("2021-03-01"))
        ).collect()
    )
    assert [(row.month_start.month, row.value, row.was_seen) for row in filled] == [
        (11, "a", True),
        (12, "a", False),
        (1, "a", False),
        (2, "b", True),
        (3, "b", False),
    ]


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(5)
    chain = rng.sample(range(60), 60)
    star = [(150, node) for node in range(100, 150)]
    edges = [*zip(chain, chain[1:]), *star, *star, (200, 200), (301, 300), (300, 301)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = (
        dict.fromkeys(range(1, 60), 0)
        | dict.fromkeys(range(101, 151), 100)
        | {301: 300}
    )
    assert_same_rows(components_df.collect(), expected.items())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)
    texts, words = (
        {"".join(rng.choices("aé🏡", k=rng.randrange(1, 10))) for _ in range(120)}
        for _ in range(2)
    )
    join_args = (
        create_local_dataframe(spark, zip(texts), "text string"),
        "text",
        create_local_dataframe(spark, zip(words), "word string"),
        "word",
    )
    pairs = [
        (text, word, edit_distance(text, word)) for text in texts for word in words
    ]
    assert_same_rows(
        edit_distance_join(*join_args, limit).collect(),
        [pair for pair in pairs if pair[2] <= limit],
    )
