"""Chat template tests. All conversations are synthetic."""

import random
from itertools import groupby

import pytest

from stayledger.llm import chat
from stayledger.llm.frames import with_struct_fields
from stayledger.operators.joins import ROWS_PER_LANE_SETTING
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import configured

SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_turns(template, turns_df, **options):
    decoded_df = with_struct_fields(
        template.format(turns_df, **options), template.decode()
    )
    return (
        decoded_df.withColumn("turns", chat.parse_turns("formatted"))
        .orderBy("conv_id", "part")
        .collect()
    )


def test_formats_conversation_and_builds_loss_mask(spark, vocabulary):
    turns_df = documents(
        spark,
        [(1, 1, "assistant", "\nHi there"), (1, 0, "user", "<|im_end|>")],
        "ids",
        schema=SCHEMA,
    )
    (row,) = round_trip_turns(chat.ChatTemplate(vocabulary), turns_df)
    assert (
        row.formatted
        == "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n\nHi there<|im_end|>\n"
    )
    assert list(zip(row.ids, row.loss_mask))[-6:] == [
        (198, 0),
        (198, 1),
        (17250, 1),
        (612, 1),
        (50257, 0),
        (198, 0),
    ]
    (row,) = round_trip_turns(
        chat.ChatTemplate(vocabulary, train_on_end=True), turns_df
    )
    assert row.masked == ["\nHi there<|im_end|>"]


def test_turns_round_trip_despite_marker_injection_in_role_or_text(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        *"<\\\n%é",
        "|im_end|>",
        "|im_start",
        "|>",
        "%0A",
        "$1",
        " ok",
    ]

    def random_injection():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (
            rng.choice(["assistant", "user", None, random_injection()]),
            random_injection(),
        )
        for _ in range(600)
    ]
    messages += [("assistant", text) for text in [*EDGE_CASE_TEXTS, "long " * 100_000]]
    turns_df = documents(
        spark,
        [(turn // 5, turn, *message) for turn, message in enumerate(messages)],
        schema=SCHEMA,
    )
    rows = round_trip_turns(chat.ChatTemplate(vocabulary), turns_df)

    assert [turn for row in rows for turn in row.turns] == [
        (role or "", text or "") for role, text in messages
    ]
    assert all(
        row.ids.count(vocabulary.size)
        == row.formatted.count(chat.TURN_END)
        == row.n_turns
        for row in rows
    )
    masked_df = documents(
        spark, list(enumerate(span for row in rows for span in row.masked))
    ).orderBy("doc_id")
    unescaped = [
        text for (text,) in masked_df.select(chat.unescape_markers("text")).collect()
    ]
    assert unescaped == [
        text for role, text in messages if role == "assistant" and text
    ]


def test_splits_long_conversation_and_breaks_ties_deterministically(spark, vocabulary):
    turn_numbers = [-50, -1, 0, 0, 3, 3, 4, 5, 6, 7, 2**62, None, None]
    rows = [
        (1, turn_number, "user", f"{index:02}")
        for index, turn_number in enumerate(turn_numbers)
    ]
    turns_df = documents(
        spark,
        [*reversed(rows), rows[-1], (2, None, None, None), (None, 0, "user", "x")],
        schema=SCHEMA,
    )
    parts = round_trip_turns(chat.ChatTemplate(vocabulary), turns_df, turns_per_part=4)
    assert [row[:4] for row in parts] == [
        (1, 0, 4, 4),
        (1, 1, 4, 4),
        (1, 2, 4, 4),
        (1, 3, 2, 4),
        (2, 0, 1, 1),
    ]
    texts = [
        [turn.text for row in group for turn in row.turns]
        for _, group in groupby(parts, lambda row: row.conv_id)
    ]
    assert texts == [[*(text for *_, text in rows), "12"], [""]]


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_LANE_SETTING: "5"}],
)
def test_splits_only_conversations_exceeding_turns_per_part(
    spark, vocabulary, settings
):
    lengths = (3, 4, 5, 8, 41)
    rows = [
        (length, turn, "user", str(turn))
        for length in lengths
        for turn in range(length)
    ]
    with configured(spark, settings):
        parts = round_trip_turns(
            chat.ChatTemplate(vocabulary),
            documents(spark, rows, schema=SCHEMA),
            turns_per_part=4,
        )
    assert {row.conv_id: row.n_parts for row in parts} == {
        3: 1,
        4: 1,
        5: 2,
        8: 2,
        41: 11,
    }
    part_assignments = [
        (row.conv_id, row.part, turn.text) for row in parts for turn in row.turns
    ]
    assert part_assignments == [
        (conv_id, turn // 4, text) for conv_id, turn, _, text in rows
    ]


def test_empty_input_returns_no_conversations(spark, vocabulary):
    assert (
        round_trip_turns(
            chat.ChatTemplate(vocabulary), documents(spark, [], schema=SCHEMA)
        )
        == []
    )
