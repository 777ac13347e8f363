"""Exact Jaccard similarity join on word shingles, using PartEnum signatures.

A document's shingle set is its distinct n-grams of ``words`` ASCII-lowercased words. A shorter text forms a single
shingle, and a text without words has no shingles and matches nothing. Shingles are compared as 64-bit hashes.

Documents with identical sets are represented by the lowest doc_id. Representatives are grouped into *blocks* (the
``family`` column): for each required signature, the blocking key is the lowest doc_id with that signature. Similar
documents always share a block, so candidate pairs are never materialized. Blocks are split into chunks of bounded
size, and a task compares the documents in a *tile*, which is a single chunk or a pair of chunks.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.llm import arrays, shared_keys
from stayledger.llm.frames import (
    get_document_join_keys,
    materialize,
    generate_temp_name,
    join_result_fields,
)
from stayledger.llm.partenum import PartEnum
from stayledger.llm.words import WordBatch, sort_unique_per_row
from stayledger.operators.components import connected_components
from stayledger.operators.joins import lookup_join

_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "variant": "int32",
        "n_shingles": "int64",
        "digest": "binary",
        "families": pa.list_(pa.int64()),
    }
)
_TILE_KEYS = ["family", "low", "high"]

# Minimum document weight in shingles, which also bounds the number of documents per chunk.
_MIN_WEIGHT = 250

# Chunks form a binary tree. One in this many documents is replicated to its parent chunk to connect the two.
_VISITING = 8

_SHINGLE_BATCH_SIZE = 2048


class JaccardJoin:
    """Self-join that links documents (doc_id, text) whose shingle sets have Jaccard similarity >= ``threshold``.

    The constructor eagerly computes signatures; the methods return links as connected components or as pairs. Null text
    is treated as empty. Rows that share a doc_id are one document with the links of all its texts, and rows with a null
    doc_id have no links. ``chunk_shingles`` bounds per-task memory and does not affect the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        chunk_shingles: int = 250_000,
    ):
        self._documents = documents
        self._words = words
        self._chunk_shingles = chunk_shingles
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        join_keys = alias_columns(**get_document_join_keys())
        texts = documents.select(*join_keys, "text")
        self._row = F.struct(*join_keys)

        num_buckets = shared_keys.get_bucket_count(
            texts, shared_keys.count_text_bytes(texts)
        )
        key_fn = partial(_compute_signatures, self._scheme, words)
        block_fn = partial(_assign_families, self._scheme)
        self._signed = materialize(
            shared_keys.count_shared_keys(
                texts, key_fn, block_fn, _SIGNATURE_SCHEMA, num_buckets
            ),
            "signed",
        )

        candidates = self._signed.filter(
            (F.size("families") > 0) & F.col("doc_id").isNotNull()
        )
        representatives = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        self._copies = materialize(
            lookup_join(candidates, representatives, ["digest"]), "copies"
        )
        members = self._copies.filter("doc_id = representative").select(
            "doc_id",
            *alias_columns(
                weight=F.greatest("n_shingles", F.lit(_MIN_WEIGHT)),
                family=F.explode("families"),
            ),
        )
        sizes = members.groupBy("family").agg(
            F.count("*").alias("size"), self._chunks(F.col("weight")).alias("chunks")
        )
        self._members = materialize(
            lookup_join(members, sizes.filter("size > 1"), ["family"], "inner"),
            "members",
        )
        self._texts = materialize(
            texts.drop("variant").join(self._members, "doc_id", "semi"), "candidates"
        )

    def classes(self) -> DataFrame:
        """Return every row with ``n_shingles`` and ``component_id``, the smallest doc_id in its connected component.

        The first pass compares documents within each chunk. This fully covers most blocks and connects large groups of
        near-duplicates in linear time. The second pass compares only documents outside a block's largest component
        against the rest of the block.
        """
        own_chunk = _assign_chunk(F.col("chunks"))
        is_replicated = (own_chunk > 0) & (
            F.pmod(F.hash("doc_id", "family"), F.lit(_VISITING)) == 0
        )
        chunk = F.explode(
            F.when(
                is_replicated, F.array(own_chunk, F.shiftright(own_chunk, 1))
            ).otherwise(F.array(own_chunk))
        )
        roots = self._roots(
            self._members.withColumn("low", chunk).withColumn("high", F.col("low")),
            self.copies(),
        )

        large_blocks = self._members.filter(F.col("chunks") > 1)
        if not large_blocks.isEmpty():
            large_blocks = large_blocks.join(
                roots, F.col("doc_id") == F.col("node"), "left"
            )
            large_blocks = materialize(
                large_blocks.selectExpr(
                    "doc_id", "family", "weight", "coalesce(root, doc_id) AS class"
                ),
                "large",
            )
            roots = self._roots(self._tiles_across_classes(large_blocks), roots)

        sizes = self._signed.select("doc_id", "variant", "n_shingles").dropDuplicates(
            ["doc_id", "variant"]
        )
        components = sizes.join(roots, F.col("doc_id") == F.col("node"), "left").select(
            F.struct("doc_id", "variant").alias("row"),
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
        )
        return join_result_fields(
            self._documents,
            components,
            {"row": self._row},
            lambda match: match.dropFields("row"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the rows of ``classes`` whose doc_id is null or the smallest in its component, without duplicates."""
        canonical = self.classes().filter(
            F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        row_num_col = generate_temp_name()
        ranked = canonical.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(self._row).orderBy("doc_id")),
        )
        return ranked.filter(F.col(row_num_col) == 1).drop(row_num_col)

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as (doc_id, other_id, similarity), with doc_id < other_id."""
        tiles = _assign_tiles(
            self._members, _assign_chunk(F.col("chunks")), F.col("chunks")
        )
        links = self._compared(
            tiles, _pairs, "doc_id long, other_id long, similarity double"
        )
        return links.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )

    def copies(self) -> DataFrame:
        """Return ``doc_id`` and ``representative`` for each document with the same shingle set as a lower doc_id."""
        return (
            self._copies.filter("doc_id <> representative")
            .select("doc_id", "representative")
            .distinct()
        )

    def _chunks(self, weight: Column) -> Column:
        return F.ceil(F.sum(weight) / self._chunk_shingles).cast("int")

    def _tiles_across_classes(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover every pair in a block, except pairs within its largest component."""
        components = members.groupBy("family", "class").agg(
            F.sum("weight").alias("weight")
        )
        chunk_counts = components.groupBy("family").agg(
            F.max(F.struct("weight", "class"))["class"].alias("largest"),
            F.ceil(F.max("weight") / self._chunk_shingles).cast("int").alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / self._chunk_shingles)
            .cast("int")
            .alias("outer"),
        )
        members = lookup_join(
            members, chunk_counts.filter(F.col("outer") > 0), ["family"], "inner"
        )
        in_largest = F.col("class") == F.col("largest")
        num_inner = F.col("inner")
        num_outer = F.col("outer")
        own_chunk = F.when(in_largest, num_outer + _assign_chunk(num_inner)).otherwise(
            _assign_chunk(num_outer)
        )
        return _assign_tiles(
            members,
            own_chunk,
            F.when(in_largest, num_outer).otherwise(num_outer + num_inner),
        )

    def _roots(self, tiles: DataFrame, known_links: DataFrame) -> DataFrame:
        """Compute connected components over ``known_links`` and the links found within ``tiles``."""
        links = self._compared(tiles, _build_spanning_edges, "node long, root long")
        return connected_components(links.union(known_links), "node", "root")

    def _compared(self, tiles: DataFrame, report: Callable, schema: str) -> DataFrame:
        texts = tiles.select("doc_id", *_TILE_KEYS).join(self._texts, "doc_id")
        compare = partial(_compare_tiles, self._words, self._scheme.threshold, report)
        return (
            texts.repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "doc_id")
            .mapInArrow(compare, schema)
        )


def _assign_chunk(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "family"), num_chunks).cast("int")


def _assign_tiles(
    members: DataFrame, own_chunk: Column, num_chunks: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair ``own_chunk`` with each of the first ``num_chunks`` chunks."""
    replicated = members.select(
        "doc_id",
        "family",
        *alias_columns(
            own=own_chunk, met=F.explode(F.sequence(F.lit(0), num_chunks - 1))
        ),
    )
    return replicated.withColumns(
        {"low": F.least("own", "met"), "high": F.greatest("own", "met")}
    )


def _build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    return sort_unique_per_row(*WordBatch(pc.ascii_lower(texts)).shingles(words))


def _compute_signatures(
    scheme: PartEnum, words: int, batch: pa.RecordBatch
) -> shared_keys.KeyBatch:
    shingles, offsets = _build_shingle_sets(batch["text"], words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    documents = (
        batch.drop_columns("text")
        .append_column("n_shingles", np.diff(offsets))
        .append_column("digest", digests)
    )
    signatures, offsets = scheme.signatures(shingles, offsets)
    doc_ids = np.repeat(batch["doc_id"].fill_null(0).to_numpy(), np.diff(offsets))
    return shared_keys.KeyBatch(documents, offsets, signatures, doc_ids)


def _assign_families(scheme: PartEnum, tally: shared_keys.KeyCounts) -> pa.RecordBatch:
    indices = np.flatnonzero(
        scheme.needed(tally.documents["n_shingles"].to_numpy(), tally.holders)
        & (tally.holders > 1)
    )
    blocking_keys = sort_unique_per_row(
        tally.lowest[indices], np.searchsorted(indices, tally.bounds)
    )
    return tally.documents.append_column("families", arrays.to_lists(*blocking_keys))


def _compare_tiles(
    words: int, threshold: Fraction, report: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in arrays.rebatch_by_group(batches, _TILE_KEYS):
        doc_ids, (shingles, offsets) = batch["doc_id"].to_numpy(), _build_shingle_sets(
            batch["text"], words
        )
        results = []
        for start, end in pairwise(tile_offsets):
            sizes = np.diff(offsets[start : end + 1])
            intersection_sizes = _compute_intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes
            )
            # The similarity and threshold are both integer ratios, so equal values round to the same float.
            similarity = intersection_sizes / np.maximum(
                sizes[:, None] + sizes - intersection_sizes, 1
            )
            results.append(
                report(doc_ids[start:end], similarity, similarity >= float(threshold))
            )
        yield pa.record_batch(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles. Valid only off the diagonal."""
    order = np.argsort(shingles, kind="stable")
    is_first = arrays.mark_run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(
        [
            *np.flatnonzero(arrays.mark_run_starts(columns // _SHINGLE_BATCH_SIZE)),
            len(columns),
        ]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _build_spanning_edges(
    doc_ids: np.ndarray, _: np.ndarray, linked: np.ndarray
) -> dict[str, np.ndarray]:
    roots = doc_ids[arrays.find_component_roots(linked)]
    return {"node": doc_ids[roots != doc_ids], "root": roots[roots != doc_ids]}


def _pairs(
    doc_ids: np.ndarray, similarity: np.ndarray, linked: np.ndarray
) -> dict[str, np.ndarray]:
    left, right = np.nonzero(linked & (doc_ids[:, None] < doc_ids))
    return {
        "doc_id": doc_ids[left],
        "other_id": doc_ids[right],
        "similarity": similarity[left, right],
    }
