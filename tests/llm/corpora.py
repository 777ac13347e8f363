"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO\tthree",
    "a b c \x00 🙂 é ß İ 漢字",
    "x" * 3_000,
]

# Column names that the operators also use internally.
COLLIDING_COLUMNS = (
    "row",
    "spans",
    "variant",
    "hits",
    "family",
    "root",
    "node",
    "rank",
    "lane",
    "point",
    "cells",
    "a.b",
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ti mo ru sen".split(),
    "zh": "zhe vor glu ap ti".split(),
    "el": "λα πο θη ρι".split(),
}


def random_language_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 4)))
        for _ in range(num_words)
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 2_000) -> str:
    return " ".join(
        f"w{rng.randrange(vocabulary)}é"[: rng.choice([5, 6])] for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or duplicate words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [random_text(rng, 1)], [words[index]] * 2]
        )
    return " ".join(words)


def repetitive_corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate a deduplication test corpus with shuffled IDs.

    Includes exact and near duplicates, shared passages of varying lengths and offsets, periodic text and edge cases.
    """
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randrange(1, 120)) for _ in range(25)]
    passages = [random_text(rng, length) for length in (5, 7, 9, 12, 13, 14, 19, 60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *originals,
        *passages,
        *[originals[0]] * 30,
    ]
    texts += [
        apply_random_edits(rng, f"{text} {passages[-1]}", rng.randrange(4))
        for text in rng.choices(originals, k=40)
    ]
    for offset in range(9):
        texts += [
            f"{random_text(rng, offset)}\n {passage} {random_text(rng, 8 - offset)}"
            for passage in passages
        ]
    texts += [random_text(rng, 60, vocabulary=2) for _ in range(12)] + [
        "la " * count for count in (12, 13, 14, 200)
    ]
    texts += [
        f"{random_text(rng, 20_000)} {passages[-1]}",
        passages[-1].upper(),
        passages[-1].replace(" ", "\r\n"),
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(doc_ids)
    rows = list(zip(doc_ids, texts))
    edge_case_id_rows = [
        (None, passages[-1]),
        (None, None),
        (1_000, originals[0]),
        (1_000, passages[-1]),
    ]
    return rows + rng.sample(rows, 8) + edge_case_id_rows


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    *output_columns: str,
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names and ``output_columns``."""
    extra_columns = [
        F.lit("extra").alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)
    ]
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def create_indexed_documents(
    spark: SparkSession, texts: Sequence[str | None], *output_columns: str
) -> DataFrame:
    return documents(spark, list(enumerate(texts)), *output_columns)


def read_sample_texts(source_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{source_dir}/documents.parquet").to_pylist()
    }


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)
