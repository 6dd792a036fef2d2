"""Word shingles and 64-bit SimHash fingerprints of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Seed of every shingle hash: the one Spark's own xxhash64 uses, so that both give the same value.
HASH_SEED = 42
# Rows whose bits may be added up in one byte each.
BYTE_ROWS = 255
# Shingles whose bits are unpacked at a time: bounds the memory a very long text takes.
SHINGLES_AT_ONCE = 1 << 18


def shingle_hashes(text: bytes | None, width: int) -> list[int]:
    """Hashes of every run of ``width`` words of ``text``, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words has one shingle, all its words; one without words none.
    """
    words = (text or b"").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(width, len(words))
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit value per run of ``hashes``: the bits set in over half of the run.

    ``sizes`` holds the length of each run, in order; an empty run gives 0.
    """
    counts = np.zeros((len(sizes), 64), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part, own = hashes[at : at + SHINGLES_AT_ONCE], owner[at : at + SHINGLES_AT_ONCE]
        lanes = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        length = np.diff(np.r_[first, len(own)])
        pieces = -(-length // BYTE_ROWS)
        piece_of = np.repeat(np.arange(len(first)), pieces)
        step = np.arange(len(piece_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sums = np.add.reduceat(lanes, first[piece_of] + step * BYTE_ROWS, axis=0).view(np.uint8).reshape(-1, 64)
        np.add.at(counts, own[first][piece_of], sums)
    set_bits = counts * 2 > np.asarray(sizes)[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def simhash(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, fp): the SimHash of each whole text as a signed 64-bit number; 0 for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = [], []
            for text in batch.column(1):
                own = shingle_hashes(text.as_py(), width)
                hashes.append(np.array(own, np.uint64))
                sizes.append(len(own))
            prints = majority_bits(np.concatenate(hashes), np.array(sizes)) if sizes else np.zeros(0, np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp long")
