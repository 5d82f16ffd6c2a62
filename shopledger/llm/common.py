"""What several operators share: intermediate tables, column names, input tables."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.storage import storage_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps neither compute it again nor depend on the executors that made
    it, and the optimizer knows its true size, so it broadcasts the table only
    if it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{storage_root(df.sparkSession)}/shopledger/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def give_back_memory() -> None:
    """Return freed memory to the system.  Python workers outlive their tasks,
    and what they hold on to is missing in the executor's later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow``, which gives its memory back when it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back_memory()

    return run


def pack(data: bytes, level: int = 1) -> bytes:
    return zstandard.compress(data, level)


def unpack(data: bytes) -> bytes:
    return zstandard.decompress(data)


def pack_numbers(numbers: np.ndarray, level: int = 1) -> bytes:
    """Compressed 32-bit numbers, all lowest bytes first: the high bytes are mostly zero."""
    return pack(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), level)


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(unpack(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
