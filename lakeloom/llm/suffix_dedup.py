"""Remove long byte strings that occur more than once anywhere in a corpus.

The suffixes of all texts are sorted and neighbours compared, as with a suffix
array, but not every suffix is written. Windows of ``length`` bytes are taken
together in runs that share an anchor (see ``anchors``):

1. Runs are range-partitioned by the leading string at their anchor, with
   splitters that Spark samples, and sorted. A run equal to its neighbour is repeated whole.
2. Runs next to a different run with the same leading string, and those at the
   boundary of a partition, may be repeated in part. Their bytes are fetched
   and every window in them is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.anchors import _mix, anchored_runs, gram_hashes
from lakeloom.llm.filters import bitmap, key_hash, marked
from lakeloom.llm.staging import staged, whole_groups
from lakeloom.tables import load

# Runs compared window by window in one go; larger groups are spread over the cluster.
GROUP_LIMIT = 16_384
# (size, shares): groups of more pieces are divided into this many shares; the last size passed counts. Smaller ones
# take a task about a second, less than the exchange of all their windows that a division costs.
SPREAD = [(GROUP_LIMIT, 64), (64 * GROUP_LIMIT, 4096)]
RUN = "gram long, whole long, row long, first long, last long"
SPAN = "row long, start long, stop long"


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.asarray(c).astype(np.int64)) for c in columns], names=names)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """One row per run of windows: hash of the string at its anchor, hash of all its bytes, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for number, first, last, anchor, gram, data, base in anchored_runs(batch.column(1).to_pylist(), length):
                (windows,) = gram_hashes(data, (length,))
                if len(first):
                    # The first and last window overlap, so together with the run's width they hold all its bytes.
                    whole = _mix(windows[base + first] + (anchor - first).astype(np.uint64), windows[base + last])
                    yield _batch(["gram", "whole", "row", "first", "last"], gram, whole, rows[number], first, last)

    return texts.mapInArrow(run, RUN)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs with two marks: repeated whole, and to be compared window by window."""
    names = ["gram", "row", "first", "last", "repeated", "unsure"]
    held = None

    def judged(rows: np.ndarray, at_start: bool, at_end: bool) -> pa.RecordBatch:
        """Marks for the rows between the first and the last one, which are only neighbours unless at a boundary."""
        gram = rows[1:, 0] == rows[:-1, 0]
        same = gram & (rows[1:, 1] == rows[:-1, 1])
        other = gram & ~same
        repeated = np.r_[False, same] | np.r_[same, False]
        unsure = np.r_[at_start, other] | np.r_[other, at_end]
        inner = slice(0 if at_start else 1, None if at_end else -1)
        rows, repeated, unsure = rows[inner], repeated[inner], unsure[inner]
        keep = repeated | unsure
        return _batch(names, rows[keep, 0], *rows[keep, 2:].T, repeated[keep], unsure[keep])

    start = True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        rows = rows if held is None else np.concatenate([held, rows])
        if len(rows) > 2:
            yield judged(rows, start, False)
            start, held = False, rows[-2:]
        else:
            held = rows
    if held is not None:
        yield judged(held, start, True)


def _fetch(texts: DataFrame, length: int, wanted: bytes, large: list[tuple[bytes, int]]) -> DataFrame:
    """(gram, share, row, first, data): the bytes of the runs whose place is marked in ``wanted``.

    ``share`` is 0, or from 1 on for a group that a bitmap of ``large`` marks, which is divided into as many shares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.frombuffer(wanted, np.uint8)
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for number, first, last, _, gram, data, base in anchored_runs(batch.column(1).to_pylist(), length):
                own = np.flatnonzero(marked(packed, rows[number], first)) if len(first) else []
                if len(own):
                    pieces = [data[base[i] + first[i] : base[i] + last[i] + length].tobytes() for i in own]
                    key, row = gram[own].view(np.int64), rows[number[own]]
                    share = np.zeros(len(key), np.int64)
                    for bits, shares in large:
                        dealt = 1 + (key_hash(row, first[own]) % np.uint64(shares)).astype(np.int64)
                        share = np.where(marked(np.frombuffer(bits, np.uint8), key), dealt, share)
                    columns = [pa.array(key), pa.array(share), pa.array(row), pa.array(first[own]), pa.array(pieces, pa.binary())]
                    yield pa.record_batch(columns, names=["gram", "share", "row", "first", "data"])

    return texts.mapInArrow(run, "gram long, share long, row long, first long, data binary")


def _compare_windows(pieces: DataFrame, length: int, group_limit: int) -> DataFrame:
    """Spans of ``pieces`` whose windows occur twice among those with the same leading string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "start", "stop", "window"]
        for table, hot in whole_groups(batches, ["gram", "share"], group_limit):
            gram, share, row, first = (np.asarray(table.column(c).combine_chunks()) for c in ("gram", "share", "row", "first"))
            data = table.column("data").to_pylist()
            sizes = np.array([len(d) - length + 1 for d in data])
            (every,) = gram_hashes(np.frombuffer(b"".join(data), np.uint8), (length,))
            starts = np.cumsum(sizes + length - 1) - sizes - length + 1
            piece = np.repeat(np.arange(len(data)), sizes)
            place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = every[starts[piece] + place] ^ gram.view(np.uint64)[piece]
            order = np.argsort(window, kind="stable")
            same = window[order][1:] == window[order][:-1]
            twice = np.zeros(len(window), bool)
            twice[order] = np.r_[False, same] | np.r_[same, False]
            if hot or share.any():
                # One witness of each window of a divided group goes on to meet the group's other parts.
                one = order[np.r_[True, ~same]]
                one = one[hot | (share[piece[one]] > 0)]
                at = first[piece[one]] + place[one]
                yield _batch(names, row[piece[one]], at, at + length, window[one].view(np.int64))
            found = np.flatnonzero(twice)
            if len(found):
                # Repeated windows of a run lie closer than their length, so they cover one span.
                edge = np.flatnonzero(np.r_[True, piece[found][1:] != piece[found][:-1]])
                low, high = place[found][edge], place[found][np.r_[edge[1:], len(found)] - 1]
                own = piece[found][edge]
                spans = _batch(names[:3], row[own], first[own] + low, first[own] + high + length)
                yield pa.record_batch([*spans.columns, pa.nulls(len(own), pa.int64())], names=names)

    dealt = pieces.repartition("gram", "share").sortWithinPartitions("gram", "share")
    found = staged(dealt.mapInArrow(run, f"{SPAN}, window long"), "window-spans")
    lone = found.where("window is not null")
    twice = staged(lone.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return found.where("window is null").drop("window").unionByName(lone.join(twice, "window").drop("window"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, which may overlap."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_py()
            edges = np.zeros(len(data) + 1, np.int32)
            places = spans.values
            np.add.at(edges, places.field("start").to_numpy(), 1)
            np.add.at(edges, places.field("stop").to_numpy(), -1)
            covered = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes())
            removed.append(int(covered.sum()))
            runs.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
        columns = [batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())]
        columns += [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every text without its repeated strings.

    A byte goes if a string of ``length`` bytes (a multiple of 8, from 256 on)
    around it also starts anywhere else in the corpus, in the same text too;
    all copies go, the first included. Texts are judged as given, as UTF-8
    bytes; matches never cross texts; null and empty texts have no bytes.
    ``n_spans`` counts maximal removed stretches and ``kept`` holds the other
    bytes. Each row is a text of its own, so repeated rows are copies of each
    other. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = staged(rows, "texts")
    texts = rows.select("row", "text").where(F.octet_length("text") >= length)
    order = ["gram", "whole", "row", "first"]
    runs = staged(_runs(texts, length), "runs").repartitionByRange(*order).sortWithinPartitions(*order)
    judged = "gram long, row long, first long, last long, repeated long, unsure long"
    found = staged(runs.mapInArrow(_compare_neighbours, judged), "compared-runs")
    whole = found.where("repeated = 1").select("row", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    unsure = found.where("unsure = 1")
    sizes = staged(unsure.groupBy("gram").count().where(F.col("count") > SPREAD[0][0]), "large-groups")
    large = [(bitmap(sizes.where(F.col("count") > size).select("gram")), shares) for size, shares in SPREAD]
    pieces = _fetch(texts, length, bitmap(unsure.select("row", "first")), large)
    spans = whole.unionByName(_compare_windows(pieces, length, group_limit))
    spans = staged(spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")

    # Only texts that may have spans are shuffled to meet them.
    with_spans = bitmap(spans.select("row"))

    @F.pandas_udf("boolean")
    def may_have_spans(row: pd.Series) -> pd.Series:
        return pd.Series(marked(np.frombuffer(with_spans, np.uint8), row.to_numpy()))

    rows = rows.withColumn("open", may_have_spans("row"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    none = F.array().cast("array<struct<start: long, stop: long>>")
    opened = rows.where("open").join(spans, "row", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    cut = opened.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    zero = F.lit(0).cast("long")
    as_is = rows.where("NOT open").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.col("text").alias("kept")
    )
    return as_is.unionByName(cut)


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without strings of 400 bytes that occur more than once in the corpus.

    ``text`` is the rest as text; a character that was cut in two is replaced there.
    """
    out = remove_repeated_strings(load(spark, tables_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
