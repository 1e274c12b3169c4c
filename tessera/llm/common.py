"""Shared pieces of the text operators: written intermediate tables and batch sizes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.session import bounded_batches, run_dir

__all__ = ["bounded_batches", "release_memory", "unused_name", "worker_memory", "written"]

T = TypeVar("T")


def release_memory() -> None:
    """Give the memory of finished work back to the system; a Python worker lives on for other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library keeps and trims freed memory so
    if trim:
        trim(0)


@lru_cache(maxsize=1)
def worker_memory(make: Callable[..., T], *args: str) -> T:
    """``make(*args)``, kept by a Python worker between tasks until it is asked for something else.

    So what one operator has learned doesn't take up memory while the next one runs."""
    return make(*args)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Cuts the lineage: later steps read the files, whichever executors are lost,
    and values that depend on how tasks ran (partition numbers) stay fixed."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
