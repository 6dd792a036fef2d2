"""Bitmaps of fixed size that tell which keys need further work: never a false no, sometimes a false yes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def key_hash(*keys: np.ndarray) -> np.ndarray:
    """64-bit hash of one or more integer columns, the same in Spark's driver and tasks."""
    value = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        value = (value ^ key.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    return value * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - BITS)


def bitmap(keys: DataFrame) -> bytes:
    """The bits of all rows of ``keys`` (integer columns): 4 MB, whatever the number of rows and tasks."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << BITS, bool)
        for batch in batches:
            bits[key_hash(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)).astype(np.int64)] = True
        words = np.packbits(bits).view(np.int64)
        used = np.flatnonzero(words)
        yield pa.record_batch([pa.array(used), pa.array(words[used])], names=["word", "bits"])

    united = keys.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << BITS - 6, np.int64)
    words[united["word"].to_numpy()] = united["bits"].to_numpy()
    return words.tobytes()


def marked(packed: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the bitmap."""
    at = key_hash(*keys).astype(np.int64)
    return (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
