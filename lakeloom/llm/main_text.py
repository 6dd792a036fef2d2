"""Extract the main text of web pages as the contiguous region with the largest score.

Words score positive and tags negative. The weights come from labelled pages:
the made-up layouts of ``page_layouts`` and, counted over a whole table, its own
pages that mark their article with one ``article`` element. One linear scan finds
the best region; parts of it that stand in elements known from menus, adverts,
reader comments and the like are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.page_layouts import LABELLED_PAGES
from lakeloom.llm.page_reader import CLOSE, INLINE, OPEN, TEXT, read_page
from lakeloom.llm.staging import staged
from lakeloom.tables import load

# Elements whose text is never read on the page.
SILENT = frozenset(
    "head title script style noscript noframes noembed template iframe object svg math canvas audio video select datalist button textarea".split()
)
ARTICLE = frozenset(("article", "main"))
# Elements whose name alone says what they hold. A header inside an article differs from that of the page.
MEANT = frozenset("nav header footer aside form dialog menu article main".split())
NAMED = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Such names speak of other elements: a page "with-sidebar" is not a sidebar.
ABOUT_OTHERS = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+", re.I)
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# The pages of a table count as much as this many labelled layouts.
TABLE_WEIGHT = 3.0
# Names on fewer of a table's labelled pages than this share are not learnt from it, which bounds the learnt table.
RARE = 0.01
# A tag found inside articles at least this often costs next to nothing; rarer ones cost the logarithm of their rarity.
COMMON_TAG = 0.1
SLIGHT = 0.01
# An element whose names weigh less than this is no part of an article.
FOREIGN = -0.5
# One whose names weigh more than this holds an article, as article and main elements do.
TELLING = 0.5


@lru_cache(1 << 14)
def element_names(name: str, attributes: str, in_article: bool) -> tuple[str, ...]:
    """What an element says about its content: its name if meant so, and the words of its class, id and role."""
    names = [f"{name} in article" if in_article else f"{name} element"] if name in MEANT else []
    if name not in ("html", "body"):
        for found in NAMED.finditer(attributes):
            own = ABOUT_OTHERS.sub("", found[1] or found[2] or found[3] or "")
            names += [w.lower().removesuffix("s") for w in NAME_WORD.findall(own)]
    return tuple(dict.fromkeys(names))


def label_counts(page: str, marked: bool) -> tuple[Counter, Counter]:
    """({feature: 1}, {feature: share inside the article}) for element names and tags of one labelled page.

    ``marked`` pages carry data-text and data-rest; in others the article is
    the only ``article`` element, and pages without exactly one give nothing.
    """
    words, inside_words, articles = Counter(), Counter(), 0
    stack: list[tuple[tuple[str, ...], bool, bool]] = [((), False, False)]
    for kind, value, attributes in read_page(page):
        if kind == CLOSE:
            stack.pop()
        names, inside, in_article = stack[-1]
        if kind == TEXT:
            size = len(value.split())
            features = set(names) if size else ()
        else:
            # A tag belongs to the article if the element around it does.
            size, features = 1, (f"</{value}>" if kind == CLOSE else f"<{value}>",)
        for feature in features:
            words[feature] += size
            inside_words[feature] += size * inside
        if kind == OPEN:
            articles += value == "article"
            if marked:
                inside = "data-text" in attributes or (inside and "data-rest" not in attributes)
            else:
                inside = inside or value == "article"
            stack.append((names + element_names(value, attributes, in_article), inside, in_article or value in ARTICLE))
    if not marked and articles != 1:
        return Counter(), Counter()
    return Counter(dict.fromkeys(words, 1)), Counter({f: inside_words[f] / n for f, n in words.items()})


def learn_weights(table: dict[str, tuple[float, float]] | None = None) -> dict[str, float]:
    """{element name or tag: weight} from the labelled layouts and ``table``, {feature: (pages, pages inside)} shares."""
    pages, inside = Counter(), Counter()
    for page in LABELLED_PAGES:
        for total, more in zip((pages, inside), label_counts(page, True), strict=True):
            total.update(more)
    for feature, (share, within) in (table or {}).items():
        pages[feature] += TABLE_WEIGHT * share
        inside[feature] += TABLE_WEIGHT * within
    weights = {}
    for feature, n in pages.items():
        if feature.startswith("<"):
            weights[feature] = min(-SLIGHT, math.log((inside[feature] + 0.02) / (n + 0.04) / COMMON_TAG))
        else:
            weights[feature] = math.log((inside[feature] + 0.25) / (n - inside[feature] + 0.25))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article of ``page``: its blocks joined by newlines, white space made single, references decoded."""
    # Per stretch of text: (block, text, score of its words, cost of the tags before it, article it stands in).
    parts: list[tuple[int, str, float, float, int]] = []
    block = cost = 0
    stack: list[tuple[float, bool, int, bool]] = [(1.0, False, 0, False)]
    articles = 0
    for kind, value, attributes in read_page(page or ""):
        lowest, silent, article, in_article = stack[-1]
        if kind == TEXT:
            if not silent:
                size = len(value.split())
                parts.append((block, value, size * min(1.0, lowest), cost, article))
                cost = 0
            continue
        cost += weights.get(f"</{value}>" if kind == CLOSE else f"<{value}>", -SLIGHT)
        if value not in INLINE:
            block += 1
        if kind == CLOSE:
            stack.pop()
            continue
        own = sum(weights.get(name, 0.0) for name in element_names(value, attributes, in_article))
        if not article and own > (FOREIGN if value in ARTICLE else TELLING):
            articles += 1
            article = articles
        stack.append((min(lowest, own) if own < FOREIGN else lowest, silent or value in SILENT, article, in_article or value in ARTICLE))
        if value == "br" and not silent:
            parts.append((block, " ", 0.0, 0.0, article))
    # The best region: the largest sum over neighbouring parts.
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (_, _, score, before, _) in enumerate(parts):
        total += before
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    # An article that the region touches is taken to its ends.
    touched = {part[4] for part in parts[slice(*region)] if part[2] > 0} - {0}
    blocks: dict[int, list[str]] = {}
    for i, (number, text, score, _, article) in enumerate(parts):
        if score >= 0 and (region[0] <= i < region[1] or article in touched):
            blocks.setdefault(number, []).append(text)
    lines = (" ".join(html.unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def article_shares(pages: DataFrame, html_col: str) -> dict[str, tuple[float, float]]:
    """{feature: (share of labelled pages with it, share inside the article)} over all pages with one ``article``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, inside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                n, within = label_counts(page, False)
                seen.update(n)
                inside.update(within)
                seen[""] += bool(n)
            if len(seen) > 1 << 16:
                yield rows(seen, inside)
                seen, inside = Counter(), Counter()
        yield rows(seen, inside)

    def rows(seen: Counter, inside: Counter) -> pa.RecordBatch:
        names = list(seen)
        columns = [pa.array(names, pa.string()), pa.array([float(seen[f]) for f in names]), pa.array([float(inside[f]) for f in names])]
        return pa.record_batch(columns, names=["feature", "n", "inside"])

    marked = pages.select(F.col(html_col).cast("string").alias("html")).where(F.col("html").ilike("%<article%"))
    counts = marked.mapInArrow(count, "feature string, n double, inside double").groupBy("feature")
    sums = staged(counts.agg(F.sum("n").alias("n"), F.sum("inside").alias("inside")), "page-features")
    labelled = sums.where("feature = ''").collect()
    total = labelled[0]["n"] if labelled else 0
    if not total:
        return {}
    often = sums.where((F.col("feature") != "") & (F.col("n") >= RARE * total)).collect()
    return {r.feature: (r.n / total, r.inside / total) for r in often}


def extract_main_text(pages: DataFrame, html_col: str = "html", result_col: str = "text") -> DataFrame:
    """``pages`` with a string column ``result_col``: the main text of each page, empty if it has none.

    Menus, headers and footers of the page, sidebars, notices, adverts, forms,
    scripts, styles and reader comments are left out; everything else of the
    article stays. Null and empty pages have no text. Text without any markup
    is its own article. Repeated rows are kept and other columns pass through
    (one already named ``result_col`` is replaced). A page is read as a whole.
    """
    weights = learn_weights(article_shares(pages, html_col))

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights))

    return pages.withColumn(result_col, text_of(F.coalesce(F.col(html_col).cast("string"), F.lit(""))))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    out = extract_main_text(pages)
    return out.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
