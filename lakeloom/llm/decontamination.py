"""Find benchmark passages inside training documents, also where a few words were replaced.

Spaced seeds look at six words of a stretch and ignore the words between
them. The masks are chosen so that every passage of 13 to 25 words with up to a
fifth of them replaced still has a seed that no replaced word touches. Longer
passages divide into such pieces, one of which has no larger share replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.filters import bitmap, marked
from lakeloom.llm.staging import staged
from lakeloom.tables import load

# Positions that each mask reads, from its first word.
MASKS = ((0, 1, 2, 3, 6, 8), (0, 1, 2, 3, 4, 5), (0, 3, 4, 5, 9, 10), (0, 2, 4, 7, 10, 11))
# Shortest reported overlap, in words, and the share of its words that must be equal.
MIN_WORDS = 13
MIN_EQUAL = 0.8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\W_]+")


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of each lower-cased run of letters and digits; punctuation does not count."""
    digest = xxhash.xxh3_64_intdigest
    words = [digest(w.encode()) for w in WORD.findall((text or "").lower())]
    return np.array(words, np.uint64)


def seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, hashes) for each mask; ``ends`` holds, per word, the end of its document."""
    for number, mask in enumerate(MASKS):
        n = max(0, len(words) - mask[-1])
        value = np.full(n, number + 1, np.uint64)
        for offset in mask:
            value = (value ^ words[offset : offset + n]) * MULTIPLIER
            value ^= value >> np.uint64(29)
        inside = np.flatnonzero(np.arange(n) + mask[-1] < ends[:n])
        yield inside, value[inside]


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, item_id, words, seeds): each benchmark row with its hashed words and their seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t) for t in batch.column(1).to_pylist()]
            found = [[{"at": a, "seed": s} for at, value in seeds(w, np.full(len(w), len(w))) for a, s in zip(at.tolist(), value.view(np.int64).tolist(), strict=True)] for w in words]
            kind = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))
            columns = [batch.column(0), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())), pa.array(found, kind)]
            yield pa.record_batch(columns, names=["item_id", "words", "seeds"])

    source = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["item_id"].dataType.simpleString()
    rows = source.mapInArrow(run, f"item_id {kind}, words array<long>, seeds array<struct<at: int, seed: long>>")
    return staged(rows.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")


def _filter(items: DataFrame) -> tuple[bytes, bytes]:
    """Two bitmaps of all seeds of the benchmark; a seed has to be in both."""
    seed = items.select(F.explode("seeds.seed").alias("seed"))
    return bitmap(seed), bitmap(seed.select("seed", F.lit(1).cast("long")))


def _suspects(docs: DataFrame, id_col: str, text_col: str, known: tuple[bytes, bytes]) -> DataFrame:
    """(id, print, words, hits): documents with a seed that passes the filter, with all their words and such seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = (np.frombuffer(k, np.uint8) for k in known)
        kind = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [word_hashes(t.as_py()) for t in part.column(1)]
                words, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
                hits: dict[int, list] = {}
                for at, value in seeds(words, np.repeat(ends, [len(t) for t in texts])):
                    near = np.flatnonzero(marked(one, value))
                    near = near[marked(two, value[near], np.ones(len(near)))]
                    for place, seed in zip(at[near].tolist(), value[near].view(np.int64).tolist(), strict=True):
                        doc = int(np.searchsorted(ends, place, "right"))
                        hits.setdefault(doc, []).append({"at": place - int(ends[doc]) + len(texts[doc]), "seed": seed})
                rows = sorted(hits)
                prints = [xxhash.xxh3_64_intdigest(texts[d].tobytes()) for d in rows]
                columns = [
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(np.array(prints, np.uint64).view(np.int64)),
                    pa.array([texts[d].view(np.int64) for d in rows], pa.list_(pa.int64())),
                    pa.array([hits[d] for d in rows], kind),
                ]
                yield pa.record_batch(columns, names=["id", "print", "words", "hits"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, print long, words array<long>, hits array<struct<at: int, seed: long>>")


def longest_overlap(equal: np.ndarray, share: float) -> tuple[int, int]:
    """(start, length) of the longest stretch of ``equal`` in which at least ``share`` is true."""
    rise = np.r_[0, np.cumsum(np.where(equal, 1 - share, -share))] + 1e-9 * np.arange(len(equal) + 1)
    lowest = np.minimum.accumulate(rise)
    start = np.searchsorted(-lowest, -rise, "left")
    length = np.arange(len(rise)) - start
    best = int(np.argmax(length))
    return int(start[best]), int(length[best])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            equal = np.array(row["item_words"]) == np.array(row["doc_words"])
            start, length = longest_overlap(equal, MIN_EQUAL)
            if length >= MIN_WORDS:
                rows.append((row["print"], row["item"], row["first"] + start, length, int(equal[start : start + length].sum())))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        names = ["print", "item", "first_word", "n_words", "n_equal"]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal): benchmark passages found in whole documents.

    One row per document and benchmark item that share an aligned stretch of
    at least ``MIN_WORDS`` words of which ``MIN_EQUAL`` are equal: the stretch
    with most equal words, counted from the document's word 0. Items with fewer words, null and empty
    texts never match. Rows that repeat an id are reported once per item.

    Documents are read once. A bitmap of fixed size lets only those with a
    likely seed go on; their seeds are then joined with the benchmark's, and
    texts that occur several times are verified once.
    """
    items = _items(benchmark, item_id_col, item_text_col)
    suspects = staged(_suspects(docs, id_col, text_col, _filter(items)), "suspects")
    texts = staged(suspects.groupBy("print").agg(F.any_value("words").alias("words"), F.any_value("hits").alias("hits")), "suspect-texts")
    known = items.select("item", F.explode("seeds").alias("s")).select("item", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed"))
    hits = texts.select("print", F.explode("hits").alias("h")).select("print", "h.at", "h.seed")
    lines = hits.join(known, "seed").select("print", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = lines.join(texts.select("print", "words"), "print").join(items.select("item", F.col("words").alias("item_words")), "item")
    first, item_first = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("words") - first, F.size("item_words") - item_first)
    pairs = pairs.select(
        "print",
        "item",
        first.cast("long").alias("first"),
        F.slice("words", first + 1, length).alias("doc_words"),
        F.slice("item_words", item_first + 1, length).alias("item_words"),
    )
    found = pairs.mapInArrow(_verify, "print long, item long, first_word long, n_words long, n_equal long")
    found = staged(found, "overlaps")
    named = suspects.select("id", "print").join(found, "print").join(items.select("item", "item_id"), "item")
    best = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("n_words"), -F.col("first_word")))
    return named.groupBy(F.col("id").alias("doc_id"), "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the place and length of the overlap."""
    return contaminated_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
