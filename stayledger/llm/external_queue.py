"""A priority queue of integer tuples that spills to disk when a task's data does not fit in memory."""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import BinaryIO, NamedTuple

import numpy as np

from stayledger.llm.arrays import stable_argsort

_MAX_BLOCKS_IN_MEMORY = 16
_MAX_RUNS_IN_MEMORY = 64


@dataclass(frozen=True)
class SpillWorkspace:
    """Scratch storage that keeps up to ``memory_items`` items per queue or array in memory before spilling to disk.

    Spill files are anonymous temporary files in Spark's local directory, deleted once no longer referenced. They are
    never read outside the task, so a task retried on another executor simply creates its own.
    """

    memory_items: int = 1 << 20

    @property
    def block(self) -> int:
        """The number of items processed per block."""
        return max(self.memory_items // _MAX_BLOCKS_IN_MEMORY, 1)

    def blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def array(self, size: int, dtype: type) -> np.ndarray:
        return (
            np.empty(size, dtype)
            if size <= self.memory_items
            else self.disk_array(size, dtype)
        )

    def disk_array(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


class _SortedRun(NamedTuple):
    """Items sorted by key, stored as a 2 x n array with keys in row 0 and values in row 1."""

    items: np.ndarray
    on_disk: bool = False


class ExternalPriorityQueue:
    """Min-priority queue with non-negative keys and FIFO ordering for equal keys.

    Each push creates a sorted run. When the in-memory runs exceed their limit, they are merged and spilled to disk.
    Each pop merges the heads of all runs.
    """

    def __init__(self, workspace: SpillWorkspace):
        self._workspace = workspace
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, keys: np.ndarray, values: np.ndarray, ahead: bool = False) -> None:
        """Enqueue items after existing items with the same key, or before them if ``ahead`` is true."""
        if not len(keys):
            return
        run = _SortedRun(
            np.array([keys, values], np.int64).take(stable_argsort(keys), axis=1)
        )
        self._runs.insert(0 if ahead else len(self._runs), run)
        in_memory_sizes = [
            items.shape[1] for items, on_disk in self._runs if not on_disk
        ]
        if (
            sum(in_memory_sizes) > self._workspace.memory_items
            or len(in_memory_sizes) > _MAX_RUNS_IN_MEMORY
        ):
            self._spill()

    def pop(self, size: int) -> np.ndarray:
        """Dequeue about ``size`` items (at least one) and return them as a 2 x n array of keys and values."""
        stride = max(size // len(self._runs), 1)
        samples = np.sort(
            np.concatenate(
                [items[0, stride - 1 : size : stride] for items, _ in self._runs]
            )
        )
        cutoff_key = (
            samples[size // stride - 1]
            if len(samples) >= size // stride
            else np.iinfo(np.int64).max
        )
        counts = [items[0, :size].searchsorted(cutoff_key) for items, _ in self._runs]
        free_slots = max(size - sum(counts), 0)
        heads, remaining_runs = [], []
        for (items, on_disk), count in zip(self._runs, counts):
            num_ties = items[0, count : count + free_slots].searchsorted(
                cutoff_key, "right"
            )
            free_slots -= num_ties
            heads.append(items[:, : count + num_ties])
            if count + num_ties < items.shape[1]:
                remaining_runs.append(_SortedRun(items[:, count + num_ties :], on_disk))
        self._runs = remaining_runs
        return _merge_runs(heads)

    def drain(self) -> Iterator[np.ndarray]:
        while self:
            yield self.pop(self._workspace.block)

    def _spill(self) -> None:
        runs = []
        for on_disk, adjacent_runs in groupby(self._runs, lambda run: run.on_disk):
            if on_disk:
                runs.extend(adjacent_runs)
                continue
            items = _merge_runs([run.items for run in adjacent_runs])
            with self._workspace.file() as file:
                items.tofile(file)
                runs.append(
                    _SortedRun(
                        np.asarray(np.memmap(file, np.int64, "r", shape=items.shape)),
                        on_disk=True,
                    )
                )
        self._runs = runs


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    items = np.concatenate(runs, axis=1)
    return items.take(np.argsort(items[0], kind="stable"), axis=1)
