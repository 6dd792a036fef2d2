"""Runnable corpus searches over a folder of input tables, with DuckDB SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans import text_search as G
from lakeloom.session import materialize
from lakeloom.sources.catalog import save_table
from lakeloom.sources.files import write_lines
from lakeloom.sources.text_tree import search_tree
from lakeloom.tables import load

LICENSE_REGEX = "[Ll]icen[cs]e"


def _lines(spark, d):
    return G.document_lines(load(spark, d, "documents").select("doc_id", "text"))


def grep_documents(spark: SparkSession, d: str) -> DataFrame:
    """Matching lines of the corpus; the matched lines are also published as a UTF-8 text table."""
    docs = load(spark, d, "documents").select("doc_id", "text")
    matches = materialize(G.search_documents(docs, LICENSE_REGEX))
    write_lines(matches, "line", "search.grep_matches")
    return matches


def search_text_files(spark: SparkSession, root: str, regex: str) -> DataFrame:
    """Matching lines of all text files below ``root``, with file and line number.

    The lines are also published as a UTF-8 text table, and the files that
    could not be read as ``search.unreadable_files``.
    """
    matches, unreadable = search_tree(spark, root, regex)
    save_table(unreadable, "search.unreadable_files")
    matches = materialize(matches)
    write_lines(matches, "line", "search.tree_matches")
    return matches


def audit_patterns(spark: SparkSession, d: str) -> DataFrame:
    return G.audit_patterns(_lines(spark, d))


# ------------------------------------------- the same results stated in DuckDB SQL

_LINES = r"""
(SELECT doc_id, unnest(parts) AS line, unnest(range(1, len(parts) + 1)) AS line_no
 FROM (SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
       FROM documents WHERE text <> '') s) l
"""

GREP_DOCUMENTS_SQL = f"""
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line FROM {_LINES} WHERE regexp_matches(line, '[Ll]icen[cs]e')
"""

AUDIT_PATTERNS_SQL = rf"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '(?is).+\.jpe?g')) AS jpeg_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}'))
         AS ip_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\x0B\f\r]*')) AS blank_lines
FROM {_LINES}
"""
