"""Regular-expression line search and line-pattern audits over a document corpus.

Documents are split into lines inside the task that reads them
(``posexplode``), so no document or match list is ever gathered in one
place; matching uses Spark's ``rlike``, which has Java's regex dialect.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import split_lines

# Whole-line patterns of the audit. \A and \z anchor at the very start and end
# (unlike $, which also matches before a final line break).
JPEG_LINE = r"(?is)\A.+\.jpe?g\z"
IPV4_LIKE_LINE = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
BLANK_LINE = r"\A\s*\z"


def document_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line: key, 1-based line number and the line without its terminator."""
    return docs.select(key, F.posexplode(split_lines(text)).alias("pos", "line")).select(
        key, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def search_lines(lines: DataFrame, regex: str, col: str = "line") -> DataFrame:
    """Lines in which ``regex`` matches anywhere; duplicates kept."""
    return lines.where(F.col(col).rlike(regex))


# Letters, digits, spaces and plain sets of them: such a pattern cannot match across a line end, nor depend
# on what stands around its match, so it is in a text exactly if it is in one of its lines.
_PLAIN_PATTERN = re.compile(r"(?:[A-Za-z0-9 ]|\[[A-Za-z0-9]+\])+")


def search_documents(docs: DataFrame, regex: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines of the documents in which ``regex`` matches anywhere, with document key and line number.

    For plain patterns, documents without a match are dropped before the
    others are split into lines; every other pattern is tried on every line.
    """
    if _PLAIN_PATTERN.fullmatch(regex):
        docs = docs.where(F.col(text).rlike(regex))
    return search_lines(document_lines(docs, key, text), regex)


def audit_patterns(lines: DataFrame, col: str = "line") -> DataFrame:
    """Counts of all lines and of lines that are wholly a JPEG name, an IPv4-like address or blank."""
    c = F.col(col)
    return lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(c.rlike(JPEG_LINE)).cast("bigint").alias("jpeg_lines"),
        F.count_if(c.rlike(IPV4_LIKE_LINE)).cast("bigint").alias("ip_lines"),
        F.count_if(c.rlike(BLANK_LINE)).cast("bigint").alias("blank_lines"),
    )
