import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from stayledger.llm import bpe, queries
from stayledger.llm.word_cache import WordCache
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_texts


@pytest.fixture(scope="module")
def library():
    return plain.load_tiktoken_encoding(queries.vocabulary_file(queries.RANK_FILE))


def test_rank_queue_pops_in_order_across_bitmaps():
    queue = bpe.RankQueue(300_000)
    ranks = [299_999, 4_096, 0, 63, 64, 4_095, 64, 300_000]
    queue.push(np.array(ranks), np.arange(len(ranks)))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [
        (0, [2]),
        (63, [3]),
        (64, [4, 6]),
        (4_095, [5]),
        (4_096, [1]),
        (299_999, [0]),
    ]


def test_encoding_matches_tiktoken_on_mixed_unicode_text(vocabulary, library):
    rng = random.Random(1)
    whitespace = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"asS'1²½é\u0301\u180e\ufeff漢🙂!_\0.,.,\n",
        "'ll",
        "<|endoftext|>",
    ]
    cached_encode = WordCache(vocabulary.encode, capacity=200_000)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2_000)
        ]
        assert cached_encode(pa.array(texts)).to_pylist() == list(
            map(library.encode_ordinary, texts)
        )


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_tiktoken_with_random_merge_ranks(seed):
    """In these synthetic vocabularies, a merge can create a lower-ranked pair and some tokens are unreachable by merging."""
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(40)}
    )
    tokens += [bytes([byte]) for byte in range(256)]
    ranks = dict(zip(tokens, rng.sample(range(5_000), len(tokens))))
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(200)]
    reference = tiktoken.Encoding(
        "made-up", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_encodes_very_long_pre_tokens(vocabulary, library):
    letters = "".join(random.Random(2).choices("etaoinsr", k=500_000))
    texts = [letters[:20_000], "a" * 20_001, " " * 5_000, letters, "=" * 1_000_000]
    ids = vocabulary.encode(pa.array(texts))
    assert ids[:3].to_pylist() == list(map(library.encode_ordinary, texts[:3]))
    assert bpe.decode_token_ids(vocabulary.tokens, ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_edge_case_texts_round_trip_with_null_as_empty(spark, vocabulary, library):
    encoded_df = documents(
        spark, list(enumerate(EDGE_CASE_TEXTS)) * 2, "ids"
    ).withColumn("ids", bpe.encode("text", vocabulary))
    rows = encoded_df.select("text", "ids", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            library.encode_ordinary(text or ""),
            (text or "").encode(),
        )
    assert documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_query_hashes_match_tiktoken(spark, sample, library):
    expected = []
    for doc_id, text in sorted(read_sample_texts(sample).items()):
        ids = library.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                plain.sha256(" ".join(map(str, ids))),
                plain.sha256(text),
            )
        )
    assert sorted(queries.token_round_trip(spark, sample).collect()) == expected
