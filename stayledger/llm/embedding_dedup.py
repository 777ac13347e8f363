"""Near-duplicate embedding detection using collision-counting LSH (based on QALSH, Huang et al., 2015).

Unit vectors are projected onto many random lines, and the projections on each line are sorted. Two vectors *collide*
on a line if one falls in a window centred on the other. Similar vectors collide on almost all lines and dissimilar
ones on few, so only pairs whose collision count reaches a binomial bound are verified by exact cosine similarity.

Collision counting is quadratic, so large labels are first bucketed into cells by random-hyperplane hashing, repeated
for as many rounds (``dealings``) as the target recall requires. Oversized cells are split into chunks and compared
pairwise. Rounds run sequentially, so only one copy of the vectors is being shuffled at any time. Identical vectors
are deduplicated up front and weighted by their row count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm import arrays
from stayledger.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    join_result_fields,
)
from stayledger.operators.components import connected_components
from stayledger.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    union_all,
)

# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0

_CELL_KEYS = ["label", "dimensions", "dealing", "cell"]
_LINKS_SCHEMA = "point array<long>, vec_id long, root long, links long"


@dataclass(frozen=True)
class CosineLSHIndex:
    """LSH index that finds pairs with cosine similarity >= ``threshold`` with probability at least ``recall``.

    The false-negative budget is split evenly between bucketing and collision counting. Each task compares two chunks
    of about ``chunk_size`` vectors at a time.
    """

    threshold: float = 0.98
    recall: float = 0.999
    lines: int = 32
    chunk_size: int = 1_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 < self.lines < 256
        ):
            raise ValueError(
                "expected a threshold and a recall between 0 and 1, and 1 to 255 lines"
            )

    @property
    def least_collisions(self) -> int:
        """The highest collision-count cutoff that still meets the recall target for a pair at the threshold."""
        hit_prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        miss_prob = 0.0
        for count in range(self.lines):
            miss_prob += (
                math.comb(self.lines, count)
                * hit_prob**count
                * (1 - hit_prob) ** (self.lines - count)
            )
            if miss_prob > (1 - self.recall) / 2:
                return count
        return self.lines

    def dealings(self, bits: int) -> int:
        """Return the number of ``bits``-bit hashing rounds needed for a pair at the threshold to share a cell."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))
            if bits
            else 1
        )

    def cells(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return the cell ID of each vector in each hashing round."""
        num_rounds = self.dealings(bits)
        signs = (
            vectors @ self._directions(num_rounds * bits, vectors.shape[1], stream=1).T
            > 0
        )
        return signs.reshape(len(vectors), num_rounds, bits) @ (1 << np.arange(bits))

    def collisions(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the projections on which each vector falls within each query's collision window."""
        directions = self._directions(self.lines, vectors.shape[1], stream=0)
        radius = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)
        counts = np.zeros((len(queries), len(vectors)), np.uint8)
        ranks = np.empty(len(vectors), np.min_scalar_type(len(vectors)))
        for centres, projections in zip(directions @ queries.T, directions @ vectors.T):
            order = np.argsort(projections)
            ranks[order] = np.arange(len(order))
            start, end = np.searchsorted(
                projections[order], [centres - radius, centres + radius]
            ).astype(ranks.dtype)
            counts += (start[:, None] <= ranks) & (ranks < end[:, None])
        return counts

    def _directions(self, count: int, dimensions: int, stream: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).standard_normal(
            (count, dimensions)
        )


def link_near_duplicates(
    embeddings: DataFrame, index: CosineLSHIndex = CosineLSHIndex()
) -> DataFrame:
    """Link each row of ``embeddings`` (vec_id, embedding, label) to near-duplicates of the same label and dimension.

    Linked rows have a double-precision cosine similarity of at least the index threshold. Adds ``n_links``, the row's
    link count, and ``component_id``, the smallest vec_id in its connected component. A row has no links if its ID,
    label or vector is null, or if the vector is empty, all zeros or contains a null or non-finite element. Duplicate
    rows link to each other, and rows that share a vec_id belong to the same component.
    """
    # Shuffle single-precision vectors as they are and upcast them inside the tasks.
    precision = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vec_id = F.col("vec_id").cast("bigint")
    vector = F.col("embedding").cast(f"array<{precision}>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    # A point is a distinct (label, vector) pair, identified by a 128-bit hash.
    point = F.when(
        is_valid,
        F.array(*(F.xxhash64(F.lit(salt), "label", vector) for salt in (0, 1))),
    ).otherwise(F.array())
    rows = embeddings.filter(vec_id.isNotNull()).select(
        vec_id, point.alias("point"), "label", vector.alias("vector")
    )
    points = rows.filter(F.size("point") > 0).groupBy("point", "label", "vector")
    points = materialize(
        points.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "points",
    )

    near_links = union_all(_find_links_by_round(_with_cells(points, index), index))
    exact_links = points.select(
        "point",
        "vec_id",
        F.col("vec_id").alias("root"),
        (F.col("copies") - 1).alias("links"),
    )
    totals = (
        near_links.union(exact_links)
        .groupBy("point")
        .agg(F.min("vec_id").alias("root"), F.sum("links").alias("n_links"))
    )
    members = materialize(
        lookup_join(rows.select("vec_id", "point").distinct(), totals, ["point"]),
        "members",
    )

    edges = members.select("vec_id", "root").union(near_links.select("vec_id", "root"))
    roots = connected_components(edges, "vec_id", "root")
    results = (
        members.drop("root")
        .join(roots, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            "point",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("root", "vec_id").alias("root"),
        )
    )

    def build_fields(match: Column) -> Column:
        return F.struct(
            F.coalesce(match["n_links"], F.lit(0)).alias("n_links"),
            match["root"].alias("component_id"),
        )

    return join_result_fields(
        embeddings, results, {"vec_id": vec_id, "point": point}, build_fields
    )


def _with_cells(points: DataFrame, index: CosineLSHIndex) -> DataFrame:
    """Add ``dimensions`` and ``cells``, which holds one cell ID per hashing round required for the point's label."""

    @F.arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array, bits: pa.Array) -> pa.Array:
        shape_keys = np.diff(arrays.get_list_offsets(vectors)) << 8 | bits.to_numpy()
        order = arrays.stable_argsort(shape_keys)
        cell_lists = []
        for group in np.split(
            order, np.flatnonzero(arrays.mark_run_starts(shape_keys[order]))[1:]
        ):
            cells = index.cells(
                _normalize_vectors(vectors.take(group)), bits[group[0]].as_py()
            )
            cell_lists.append(
                arrays.to_lists(
                    cells.ravel(), np.arange(0, cells.size + 1, cells.shape[1])
                )
            )
        return pa.concat_arrays(cell_lists).take(np.argsort(order))

    limit_arrow_batch_size(points.sparkSession)
    # Target a quarter of a chunk per cell, so that few cells exceed one chunk.
    num_chunks = F.count("*") / index.chunk_size
    bits = points.groupBy("label").agg(
        F.when(num_chunks > 1, F.ceil(F.log2(4 * num_chunks)))
        .otherwise(0)
        .alias("bits")
    )
    joined = lookup_join(
        points, materialize_for_size_estimate(bits), ["label"], spread_by=["vec_id"]
    )
    return materialize(
        joined.withColumns(
            {"cells": assign_cells("vector", "bits"), "dimensions": F.size("vector")}
        ),
        "cells",
    )


def _find_links_by_round(
    points: DataFrame, index: CosineLSHIndex
) -> Iterator[DataFrame]:
    """Yield the materialized links of each hashing round, releasing its shuffle files before the next one starts."""
    cells = points.select("*", F.posexplode("cells").alias("dealing", "cell")).groupBy(
        *_CELL_KEYS
    )
    large_cells = materialize(
        cells.agg(F.ceil(F.count("*") / index.chunk_size).alias("chunks")).filter(
            "chunks > 1"
        ),
        "crowded",
    )
    for round_id in range(index.dealings(points.agg(F.max("bits")).first()[0] or 0)):
        bucketed = points.filter(F.size("cells") > round_id).withColumns(
            {
                "dealing": F.lit(round_id),
                "cell": F.get("cells", round_id),
                "cells": F.slice("cells", 1, round_id),
            }
        )
        tiles = _assign_tiles(bucketed, large_cells).groupBy(*_CELL_KEYS, "low", "high")
        yield materialize(
            tiles.applyInArrow(lambda tile: _compare_tile(index, tile), _LINKS_SCHEMA),
            "links",
        )


def _assign_tiles(points: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Replicate each point once per chunk in its cell, keyed by tile: the chunk pair (``low``, ``high``)."""
    points = lookup_join(points, large_cells, _CELL_KEYS, spread_by=["vec_id"]).fillna(
        {"chunks": 1}
    )
    own_chunk = F.pmod(F.xxhash64("point"), "chunks")
    other_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    replicated = points.select("*", own_chunk.alias("own"), other_chunk.alias("met"))
    tiles = replicated.withColumns(
        {"low": F.least("own", "met"), "high": F.greatest("own", "met")}
    )
    return tiles.drop("bits", "chunks", "met")


def _compare_tile(index: CosineLSHIndex, tile: pa.Table) -> pa.Table:
    """Return each linked point in a tile with its number of linked rows and its local component root."""
    vectors = _normalize_vectors(tile["vector"].combine_chunks())
    chunk_ids = tile["own"].to_numpy()
    queries, targets = (
        np.flatnonzero(chunk_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    candidates = (
        index.collisions(vectors[queries], vectors[targets]) >= index.least_collisions
    )
    if tile["low"][0] == tile["high"][0]:
        candidates = np.triu(candidates, 1)

    # Count each pair only in the first round in which it shares a cell.
    cells, _ = arrays.flatten_lists(tile["cells"].combine_chunks())
    for prev_cells in cells.reshape(len(tile), tile["dealing"][0].as_py()).T:
        candidates &= prev_cells[queries, None] != prev_cells[targets]

    query_mask = candidates.any(axis=1)
    target_mask = candidates.any(axis=0)
    queries = queries[query_mask]
    targets = targets[target_mask]
    candidates = candidates[np.ix_(query_mask, target_mask)]
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(queries, targets)] = candidates & (
        vectors[queries] @ vectors[targets].T >= index.threshold
    )
    adjacency |= adjacency.T

    roots = tile["vec_id"].take(arrays.find_component_roots(adjacency))
    degrees = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "point": tile["point"],
            "vec_id": tile["vec_id"],
            "root": roots,
            "links": degrees,
        }
    ).filter(degrees > 0)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors, first dividing by the largest magnitude so the squares don't overflow or underflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
