"""Languages of words in code-switched text, by a linear-chain conditional random field.

Each word has features from its affixes, its letter n-grams and a lexicon of
frequent words; learned transitions say how often neighbouring words change
language. Forward-backward gives every word's probability of each language,
and a document's language is the one with most of its words.

All texts of a batch form one chain. The step into the first word of a text
forgets what came before, so texts do not influence each other, and whole
stretches of the chain are advanced together, however long a text is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged
from lakeloom.tables import load

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
FEATURES = 1 << 16
# Texts the model learns from at most, words used of them, and words in the lexicon.
TRAINING_TEXTS, TRAINING_WORDS, LEXICON = 1500, 300_000, 4000
STEPS, STRETCH = 40, 64
# Words labelled at a time.
CHUNK_WORDS = 1 << 19


def _hashed(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(feature, word number) pairs in no particular order: n-grams, prefixes, suffixes and lexicon entries."""
    data = [f"^{w}$".encode() for w in words]
    text = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    sizes = np.array([len(d) for d in data], np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    features, numbers = [], []
    for size in (2, 3, 4):
        if len(text) < size:
            continue
        value = np.zeros(len(text) - size + 1, np.uint64)
        for at in range(size):
            value = value * np.uint64(257) + text[at : at + len(value)]
        place = np.arange(len(value))
        inside = place + size <= ends[owner[: len(value)]]
        features.append(_hashed(value[inside], size))
        numbers.append(owner[: len(value)][inside])
        # Affixes are the n-grams at either end, under names of their own.
        starts = ends - sizes
        long = np.flatnonzero(sizes >= size)
        features += [_hashed(value[starts[long]], 10 + size), _hashed(value[ends[long] - size], 20 + size)]
        numbers += [long, long]
    known = [(lexicon[w], n) for n, w in enumerate(words) if w in lexicon]
    if known:
        entry, number = np.array(known, np.int64).T
        features.append(_hashed(entry.astype(np.uint64), 30))
        numbers.append(number)
    return np.concatenate(features), np.concatenate(numbers)


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray, want_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over one chain: each word's probabilities, and expected counts of transitions.

    ``scores`` holds a row per word and a column per language, ``moves`` the
    transition scores, and ``first`` marks words that start a text.
    """
    n, k = scores.shape
    rows = -(-n // STRETCH)
    pad = rows * STRETCH - n
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    local = np.concatenate([local, np.ones((pad, k))]).reshape(rows, STRETCH, k)
    start = np.concatenate([first, np.ones(pad, bool)]).reshape(rows, STRETCH)
    step = np.exp(moves - moves.max())

    # Product of the transitions over each stretch.
    product = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
    for t in range(STRETCH):
        fresh = start[:, t, None, None]
        product = np.where(fresh, product.sum(axis=2, keepdims=True), (product.reshape(-1, k) @ step).reshape(rows, k, k)) * local[:, t, None, :]
        product /= product.max(axis=(1, 2), keepdims=True)
    before, after = np.ones((rows, k)), np.ones((rows, k))
    for row in range(1, rows):
        value = before[row - 1] @ product[row - 1]
        before[row] = value / value.max()
    for row in range(rows - 2, -1, -1):
        value = product[row + 1] @ after[row + 1]
        after[row] = value / value.max()

    forward, backward = np.empty_like(local), np.empty_like(local)
    state = before
    for t in range(STRETCH):
        state = np.where(start[:, t, None], state.sum(axis=1, keepdims=True), state @ step) * local[:, t]
        state = state / state.max(axis=1, keepdims=True)
        forward[:, t] = state
    state = after
    for t in range(STRETCH - 1, -1, -1):
        backward[:, t] = state
        ahead = state * local[:, t]
        state = np.where(start[:, t, None], ahead.sum(axis=1, keepdims=True), ahead @ step.T)
        state = state / state.max(axis=1, keepdims=True)
    forward, backward, local = (x.reshape(-1, k)[:n] for x in (forward, backward, local))
    found = forward * backward
    found /= found.sum(axis=1, keepdims=True)
    counts = np.zeros((k, k))
    if want_moves:
        inner = np.flatnonzero(~first[1:])
        both = forward[inner, :, None] * step * (local * backward)[inner + 1, None, :]
        counts = (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return found, counts


@dataclass
class LanguageModel:
    """Weights of the features and transitions for each language."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        feature, number = word_features(words, self.lexicon)
        columns = [np.bincount(number, self.weights[feature, k], len(words)) for k in range(len(self.languages))]
        return np.stack(columns, axis=1)

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text, each word's probability of each language."""
        sizes = [len(t) for t in texts]
        chain = pa.array([w for t in texts for w in t], pa.string()).dictionary_encode()
        if not len(chain):
            return [np.zeros((0, len(self.languages))) for _ in texts]
        first = np.zeros(len(chain), bool)
        first[np.cumsum([0, *sizes])[:-1][np.array(sizes) > 0]] = True
        scores = self.word_scores(chain.dictionary.to_pylist())[chain.indices.to_numpy()]
        return np.split(marginals(scores, self.moves, first)[0], np.cumsum(sizes)[:-1])


def train(texts: list[tuple[str, str]]) -> LanguageModel:
    """Fit a model to (text, language) pairs.

    Texts are cut into spans of 5 to 60 words that are shuffled and chained,
    so that the transitions are learnt from text that changes language.
    """
    rng = np.random.default_rng(0)
    languages = sorted({language for _, language in texts})
    spans: list[tuple[int, list[str]]] = []
    for text, language in texts:
        words, at = WORD.findall(text.lower()), 0
        while at < len(words):
            size = int(rng.integers(5, 61))
            spans.append((languages.index(language), words[at : at + size]))
            at += size
    spans = [spans[i] for i in rng.permutation(len(spans))]
    kept = np.searchsorted(np.cumsum([len(w) for _, w in spans]), TRAINING_WORDS) + 1
    spans = spans[:kept]
    chain = pa.array([w for _, words in spans for w in words], pa.string()).dictionary_encode()
    words, place = chain.dictionary.to_pylist(), chain.indices.to_numpy()
    truth = np.repeat([k for k, _ in spans], [len(w) for _, w in spans]).astype(np.int64)
    lexicon = {w: n for n, (w, _) in enumerate(Counter(dict(zip(words, np.bincount(place).tolist(), strict=True))).most_common(LEXICON))}
    k = len(languages)
    model = LanguageModel(languages, lexicon, np.zeros((FEATURES, k)), np.zeros((k, k)))
    if not len(chain):
        return model

    feature, number = word_features(words, lexicon)
    # Some texts follow each other as new texts, as they will when words are labelled.
    first = np.zeros(len(truth), bool)
    first[np.cumsum([0, *(len(w) for _, w in spans)])[:-1][::4]] = True
    inner = np.flatnonzero(~first[1:])
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
    actual = np.eye(k)[truth]
    slope_w, slope_m = np.full((FEATURES, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(STEPS):
        scores = np.stack([np.bincount(number, model.weights[feature, j], len(words)) for j in range(k)], axis=1)
        found, counts = marginals(scores[place], model.moves, first, want_moves=True)
        error = np.stack([np.bincount(place, (actual - found)[:, j], len(words)) for j in range(k)], axis=1)
        change = np.stack([np.bincount(feature, error[number, j], FEATURES) for j in range(k)], axis=1) - 0.1 * model.weights
        shift = seen - counts - 0.1 * model.moves
        slope_w += change**2
        slope_m += shift**2
        model.weights += 0.3 * change / np.sqrt(slope_w)
        model.moves += 0.3 * shift / np.sqrt(slope_m)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, word_share) for every row of ``docs``, from its whole text.

    ``word_share`` maps each language to its expected share of the text's words;
    ``lang_pred`` is the largest and ``score`` its share. Texts without a
    letter (null and empty ones too) are ``und`` with score 0, and so is every text
    if the model has seen no language. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.float64())

        def answer(ids: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
            shares = [p.mean(axis=0) if len(p) else None for p in (model.label(texts) if model.languages else [[]] * len(texts))]
            best = [None if s is None else int(np.argmax(s)) for s in shares]
            names = pa.array([UNKNOWN if b is None else model.languages[b] for b in best])
            score = pa.array([0.0 if b is None else min(1.0, float(s[b])) for b, s in zip(best, shares, strict=True)])
            parts = pa.array([[] if s is None else list(zip(model.languages, s.tolist(), strict=True)) for s in shares], kind)
            return pa.record_batch([ids, names, score, parts], names=["doc_id", "lang_pred", "score", "word_share"])

        for batch in batches:
            held, words, start = [], 0, 0
            for at, text in enumerate(batch.column(1)):
                held.append(WORD.findall((text.as_py() or "").lower()))
                words += len(held[-1])
                if words >= CHUNK_WORDS or at == batch.num_rows - 1:
                    yield answer(batch.column(0).slice(start, len(held)), held)
                    held, words, start = [], 0, at + 1

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, word_share map<string, double>")


def training_sample(docs: DataFrame, texts: int = TRAINING_TEXTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> list[tuple[str, str]]:
    """At most ``texts`` labelled rows, chosen by a hash of the id, and evenly over the languages where there are enough."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    # Ids are thinned to a few times the sample, then the first of each language are taken.
    each = max(1, texts // len(counts))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2.0 * each / n + 0.001))])
    ids = staged(known.where(share <= limits[F.col("lang")]), "language-sample")
    order = "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(id), id, text) AS place"
    rows = ids.selectExpr("text", "lang", order).where(F.col("place") <= each).orderBy("lang", "place").collect()
    return [(r.text, r.lang) for r in rows]


def held_out(id_col: str) -> Column:
    """Every fourth document by checksum of its id: never learnt from, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled documents that are not held out."""
    docs = load(spark, tables_dir, "documents")
    model = train(training_sample(docs.where(~held_out("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "word_share")
