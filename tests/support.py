"""Shared test helpers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stayledger.sources.files import HadoopFileSystem

day = date.fromisoformat


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping(
    when: Callable[[str], bool], error: type[Exception] = Stopped
) -> Iterator[None]:
    """Simulate a crash just before a file is moved to a path matching ``when``. Every durable change is a file move."""
    original_move = HadoopFileSystem.move

    def move_or_raise(fs: HadoopFileSystem, source: str, target: str) -> None:
        if when(target):
            raise Stopped(target)
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(HadoopFileSystem, "move", move_or_raise)
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_drop_file(root: Path, path: str, *lines: str, newline: str = "\n") -> None:
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes("".join(line + newline for line in lines).encode())


def list_file_names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.rglob("*") if path.is_file())


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
