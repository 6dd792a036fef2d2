"""Mine collocations: phrases whose words stand together more often than their parts would by chance.

Phrases are counted by dynamic itemset counting. The texts lie in equal shards
that are scanned in a cycle. Words count from the start; after every shard a
longer phrase becomes active once both phrases that it extends (it without its
last word, and without its first) have reached the threshold, and it counts from
the next shard until it has met every shard once. Lengths thus share scans instead
of taking one whole pass each, and phrases with a rare part are never counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeloom.llm.filters import bitmap, marked
from lakeloom.llm.staging import staged
from lakeloom.tables import load

NO_LANGUAGE = "und"
# What each byte is: part of a word, white space between words, or the end of a piece that no phrase crosses.
WORD, SPACE, END = range(3)
KIND = np.full(256, WORD, np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\x0b\x0c\r")] = END
# Bytes of text counted together before their phrases leave a task.
TEXT_AT_ONCE = 8 << 20
ROWS_AT_ONCE = 1 << 16
NEVER = 1 << 30
PHRASE = ["lang", "phrase", "words"]
COUNTS = "lang string, phrase string, words int, active int, n long"
# Counts below this are left out when phrases are activated early; they enter once the phrase has met every shard.
EARLY = 3
# Parts in which the best phrases of one language are first ranked.
RANK_PARTS = 16


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a longer phrase from the hashes of the two phrases that it extends."""
    out = (a ^ (b >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xC2B2AE3D27D4EB4F)


def _phrase_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of (lang, phrase, words), the same as those by which scans look phrases up."""
    for batch in batches:
        size = batch.column(2).to_numpy()
        for length in np.unique(size):
            own = batch.filter(pa.array(size == length))
            lang = np.fromiter((xxhash.xxh64_intdigest(x, 1) for x in own.column(0).to_pylist()), np.uint64, own.num_rows)
            words = pc.split_pattern(own.column(1), " ").flatten().to_pylist()
            each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).reshape(-1, length)
            parts = [_mixed(lang, each[:, k]) for k in range(length)]
            while len(parts) > 1:
                parts = [_mixed(a, b) for a, b in pairwise(parts)]
            yield pa.record_batch([pa.array(parts[0].view(np.int64))], names=["hash"])


def _words(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """(vocabulary, word number, piece number): the words of ``texts`` in order, A-Z lower-cased."""
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    kind = KIND[data]
    inside = kind == WORD
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    start, stop = edge[::2], edge[1::2]
    ends = np.r_[0, np.cumsum(stop - start)].astype(np.int32)
    letters = pa.py_buffer(data[inside].tobytes())
    words = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends.tobytes()), letters]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.cumsum(kind == END, dtype=np.int32)[start]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, counts, numbers): a place and the count of each distinct value, and the number of every value."""
    order = np.argsort(values)
    new = np.flatnonzero(np.diff(values[order], prepend=values[order[:1]] - 1))
    counts = np.diff(new, append=len(values))
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.repeat(np.arange(len(new)), counts)
    return order[new], counts, numbers


def _dated(hashes: np.ndarray, reached: list[tuple[int, bytes]]) -> np.ndarray:
    """The scan after which each phrase was first found at the threshold, else NEVER."""
    since, left = np.full(len(hashes), NEVER, np.int32), np.arange(len(hashes))
    for after, bits in reversed(reached):
        left = left[marked(np.frombuffer(bits, np.uint8), hashes[left].view(np.int64))]
        since[left] = after
    return since


def _count(texts: list[bytes], lang: str, stop: int, shards: int, longest: int, reached: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in some texts of one language that are active in scan ``stop``.

    ``reached`` holds, per scan after which it grew, the bitmap of all phrases
    at the threshold by then. The first one that has a phrase dates it, also
    if by a collision; so a phrase always counts in exactly ``shards`` scans.
    """
    vocabulary, code, piece = _words(texts)
    size = len(vocabulary)
    if not size:
        return
    own = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary.to_pylist()), np.uint64, size)
    hashes = _mixed(np.full(size, xxhash.xxh64_intdigest(lang, 1), np.uint64), own)
    since = _dated(hashes, reached)
    if stop < shards:
        yield from _rows(vocabulary, [np.arange(size)], np.zeros(size, np.int32), np.bincount(code, minlength=size), lang)
    # Per place where a phrase of the length at hand starts: the place, the phrase's number, hash and date.
    place, number, hashes, since = np.arange(len(code)), code, hashes[code], since[code]
    for length in range(2, longest + 1):
        left = np.flatnonzero((since[:-1] < NEVER) & (since[1:] < NEVER) & (place[1:] == place[:-1] + 1))
        left = left[piece[place[left]] == piece[place[left] + 1]]
        before = number[left] if length == 2 else _distinct(number[left])[2]
        active, hashes, place = np.maximum(since[left], since[left + 1]), _mixed(hashes[left], hashes[left + 1]), place[left]
        number = before * size + code[place + length - 1]
        counted = np.flatnonzero((active <= stop) & (active > stop - shards))
        first, n, _ = _distinct(number[counted])
        at = counted[first]
        yield from _rows(vocabulary, [code[place[at] + k] for k in range(length)], active[at], n, lang)
        # By a collision a phrase may seem older than its parts, but no place of it was seen before they were active.
        since = np.maximum(active, _dated(hashes, reached)) if length < longest else since


def _rows(vocabulary: pa.BinaryArray, words: list[np.ndarray], active: np.ndarray, n: np.ndarray, lang: str) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(n), ROWS_AT_ONCE):
        some = slice(i, i + ROWS_AT_ONCE)
        parts = [vocabulary.take(pa.array(w[some])) for w in words]
        phrase = pc.binary_join_element_wise(*parts, b" ") if len(parts) > 1 else parts[0]
        rows = len(phrase)
        columns = [pa.repeat(lang, rows), phrase.cast(pa.string()), pa.repeat(pa.scalar(len(parts), pa.int32()), rows)]
        yield pa.record_batch([*columns, pa.array(active[some].astype(np.int32)), pa.array(n[some])], names=[*PHRASE, "active", "n"])


def _united(bits: bytes, more: bytes) -> bytes:
    return (np.frombuffer(bits, np.uint8) | np.frombuffer(more, np.uint8)).tobytes() if more else bits


def count_phrases(docs: DataFrame, lang_col: str, text_col: str, longest: int, least: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, words, a), (lang, n)): phrases found ``least`` times or more, and all words of each language."""
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")
    texts = docs.select(lang, F.col(text_col).cast("string").cast("binary").alias("text"), shard).where("octet_length(text) > 0")
    texts = staged(texts, "phrase-shards", by="shard")
    reached: list[tuple[int, bytes]] = []
    grown, stop, found, complete, early = {0}, 0, None, None, None

    def scan(stop: int, reached: list[tuple[int, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, size = defaultdict(list), 0
            for batch in batches:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    texts[lang].append(text.as_py())
                    size += len(texts[lang][-1])
                    if size >= TEXT_AT_ONCE:
                        for own in texts:
                            yield from _count(texts[own], own, stop, shards, longest, reached)
                        texts, size = defaultdict(list), 0
            for own in texts:
                yield from _count(texts[own], own, stop, shards, longest, reached)

        return staged(texts.where(F.col("shard") == stop % shards).select("lang", "text").mapInArrow(run, COUNTS), "phrase-counts")

    total = F.sum("n").alias("a")
    while any(stop - shards < after <= stop for after in grown):
        counts = scan(stop, list(reached))
        found = counts if found is None else found.unionByName(counts)
        stop += 1
        met = stop - shards  # phrases active since then have met every shard
        new = counts.where((F.col("words") < longest) & (F.col("n") >= EARLY)).groupBy(*PHRASE).agg(F.sum("n").alias("n"))
        new = staged(new, "early-counts")
        early = new if early is None else early.unionByName(new)
        often = early.groupBy(*PHRASE).agg(total).where(F.col("a") >= least)
        if met in grown:
            whole = staged(found.where(F.col("active") == met).groupBy(*PHRASE).agg(total).where(F.col("a") >= least), "frequent-phrases")
            complete = whole if complete is None else complete.unionByName(whole)
            often = often.unionByName(whole.where(F.col("words") < longest))
        before = reached[-1][1] if reached else b""
        bits = _united(bitmap(often.select(*PHRASE).mapInArrow(_phrase_hashes, "hash long")), before)
        if bits.strip(b"\0") and bits != before:
            reached.append((stop, bits))
            grown.add(stop)
    sizes = found.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return complete, staged(sizes, "language-sizes")


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    longest: int = 3,
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
    shards: int = 3,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` best phrases of 2 to ``longest`` words per language.

    A-Z are lower-cased; words are separated by blanks and tabs, and phrases
    cross none of ``. , ; : ! ?`` nor a line end. ``a`` counts all places of a
    phrase, ``l`` and ``r`` those of its two parts at the cut with the lowest
    score floor(1000000 a a / (l r)), ``n`` all words of the language. Phrases
    found less than ``least`` times are out, and so are those inside a longer
    phrase that has at least ``covered`` percent of their count. Ties go by count, then phrase.

    A null language counts as ``und`` and a null text as empty. Each row is a
    text of its own, repeated rows too; other columns are ignored. An empty table gives no rows.
    """
    counts, sizes = count_phrases(docs, lang_col, text_col, longest, least, shards)
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    longer = counts.where("words > 1")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", joined(F.lit(1), F.col("cut"))).withColumn("right", joined(F.col("cut") + 1, F.col("words") - F.col("cut")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    # Decimals, since the products pass 64 bits.
    whole = cuts.select("*", *[F.col(c).cast("decimal(15,0)").alias(f"{c}_") for c in "alr"])
    score = F.expr("1000000BD * a_ * a_ div (l_ * r_)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    scored = whole.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size)),
        )
    )
    inner = longer.where("words > 2").select("lang", "a", F.explode(F.array_distinct(spans)).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"around IS NULL OR 100 * around < {int(covered)} * a")).drop("around")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part")
    some = free.select("*", part).withColumn("rank", F.row_number().over(W.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = some.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two and three words of each language in the documents."""
    return collocations(load(spark, tables_dir, "documents"))
