"""Quality of whole texts by their labelled neighbours in a latent space of words and writing style.

Terms are the words of a text and the way it is written: sequences of
character classes (``A!! A!!``, ``a | a |``) and how often a word follows
itself. Term weights come from all documents. A truncated singular value
decomposition of labelled texts gives the latent space, and every document is
scored by the labels of its most similar labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged
from lakeloom.tables import load

# Terms of style and, after them, of words; words are hashed into theirs.
STYLE_TERMS, WORD_TERMS = 2048, 2048
TERMS = STYLE_TERMS + WORD_TERMS
# Weight of words beside style: they are many and mostly tell the subject of a text, not its quality.
WORD_WEIGHT = 0.3
# Labelled texts the classifier learns from at most, dimensions of the latent space, and neighbours that vote.
REFERENCES, DIMENSIONS, NEIGHBOURS = 4096, 64, 15
# Scores from here on count as good.
GOOD_FROM = 0.3
# Bytes whose terms are counted at a time.
PIECE = 1 << 18


def _classes() -> np.ndarray:
    """Class of each byte: small and capital letters, digits and spaces are one each; other signs stand for themselves."""
    table = np.arange(256, dtype=np.uint8)
    for group in (b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c"):
        table[np.frombuffer(group, np.uint8)] = group[0]
    return table


CLASSES = _classes()
SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _spread(value: np.ndarray, terms: int) -> np.ndarray:
    return (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % terms


def text_terms(text: bytes) -> np.ndarray:
    """How often each term occurs in a text. Terms 0 and 1 count words that do not and do repeat the word before."""
    counts = np.zeros(TERMS, np.int64)
    for start in range(0, len(text), PIECE):
        data = np.frombuffer(text[start : start + PIECE], np.uint8)
        kind = CLASSES[data]
        runs = kind[np.r_[True, kind[1:] != kind[:-1]]].astype(np.uint64)
        for size in (2, 3, 4):
            if len(runs) >= size:
                value = np.full(len(runs) - size + 1, size, np.uint64)
                for at in range(size):
                    value = value * np.uint64(257) + runs[at : at + len(value)]
                counts += np.bincount(_spread(value, STYLE_TERMS - 2) + 2, minlength=TERMS)
        space = SPACES[data]
        first = np.flatnonzero(~space & np.r_[True, space[:-1]])
        if len(first):
            place = np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)]))
            letters = np.where(space, 0, (data.astype(np.uint64) + np.uint64(1)) * (np.uint64(2) * place.astype(np.uint64) + np.uint64(3)) ** np.uint64(5))
            words = np.add.reduceat(letters, first)
            again = int((words[1:] == words[:-1]).sum())
            counts[0] += len(words) - again
            counts[1] += again
            counts += np.bincount(_spread(words, WORD_TERMS) + STYLE_TERMS, minlength=TERMS)
    return counts


def _term_lists(docs: DataFrame) -> DataFrame:
    """(doc_id, terms, counts): the terms of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = [], []
            for text in batch.column(1):
                found = text_terms(text.as_py() or b"")
                own = np.flatnonzero(found)
                terms.append(own.astype(np.int16))
                counts.append(found[own].astype(np.int32))
            columns = [batch.column(0), pa.array(terms, pa.list_(pa.int16())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["doc_id", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, terms array<short>, counts array<int>")


def _dense(terms: pa.Array, counts: pa.Array) -> np.ndarray:
    """One row per text: the share of each term among those of its kind, square-rooted so that common terms do not hide the rest."""
    out = np.zeros((len(terms), TERMS), np.float32)
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    out[row, terms.flatten().to_numpy()] = counts.flatten().to_numpy()
    for kind in (out[:, :STYLE_TERMS], out[:, STYLE_TERMS:]):
        kind /= np.maximum(kind.sum(axis=1, keepdims=True), 1)
    return np.sqrt(out, out=out)


def _main_axes(rows: np.ndarray) -> np.ndarray:
    """The ``DIMENSIONS`` directions along which ``rows`` vary most, by repeated multiplication of a fixed random start."""
    axes = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(12):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    _, _, turned = np.linalg.svd(rows @ axes, full_matrices=False)
    return (axes @ turned.T)[:, :DIMENSIONS]


@dataclass
class QualityModel:
    """Latent vectors of the labelled texts with their labels; its size has a fixed bound."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, rows: np.ndarray) -> np.ndarray:
        found = (rows * self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Votes of the nearest labelled texts, weighted by a power of the cosine; the overall share of good labels where none is similar."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(rows), prior)
        cosine = self.latent(rows) @ self.vectors.T
        near = np.argpartition(-cosine, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 8
        return np.clip(((weight * self.labels[near]).sum(axis=1) + 1e-6 * prior) / (weight.sum(axis=1) + 1e-6), 0, 1)


def _document_counts(terms: DataFrame) -> np.ndarray:
    """Number of documents with each term, over all documents."""
    rows = terms.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    counts = np.zeros(TERMS)
    for term, n in rows:
        counts[term] = n
    return counts


def fit_quality(terms: DataFrame, labels: DataFrame, references: int = REFERENCES) -> QualityModel:
    """Learn from at most ``references`` rows of ``labels`` (doc_id, label), chosen by a hash of the id."""
    n_docs = terms.count()
    weights = np.log((1 + n_docs) / (1 + _document_counts(terms))).astype(np.float32) + 0.1
    weights[STYLE_TERMS:] *= WORD_WEIGHT
    usable = terms.where(F.size("terms") > 0)
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    # Only ids are shuffled; the terms of the chosen rows, whose number is bounded, are then looked up where they lie.
    known = labels.where("label IN (0, 1)").distinct().join(usable.select("doc_id"), "doc_id", "left_semi").orderBy(*order).limit(references)
    chosen = usable.join(F.broadcast(known), "doc_id").orderBy(*order).limit(references)
    chosen = chosen.select("label", "terms", "counts").toArrow().combine_chunks()
    columns = [chosen.column(c).combine_chunks() for c in ("label", "terms", "counts")]
    rows = _dense(*columns[1:]) * weights
    model = QualityModel(weights, _main_axes(rows), rows[:0, :DIMENSIONS], columns[0].to_numpy().astype(np.float64))
    model.vectors = model.latent(rows / weights)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", references: int = REFERENCES
) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``, from its whole text only.

    ``labels`` has the id and a label, 1 for good and 0 for bad; other labels
    are ignored. ``score`` runs from 0 to 1, and ``predicted`` is 1 from
    ``GOOD_FROM`` on. Texts without any term (null or empty ones) get the share
    of good labels, or 0.5 if nothing is labelled. Repeated rows and null ids
    are scored like others; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    terms = staged(_term_lists(texts), "text-terms")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    model = fit_quality(terms, known, references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                score = model.score(_dense(part.column(1), part.column(2)))
                columns = [part.column(0), pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))]
                yield pa.record_batch(columns, names=["doc_id", "score", "predicted"])

    kind = terms.schema["doc_id"].dataType.simpleString()
    return terms.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def held_out(id_col: str) -> Column:
    """Every fifth document by checksum of its id: never learnt from, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents that are not held out."""
    labels = load(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = score_quality(load(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
