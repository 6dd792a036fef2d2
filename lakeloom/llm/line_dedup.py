"""Remove lines that many documents share, such as licence headers and navigation bars."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged
from lakeloom.tables import load

SPACE = " \t\n\x0b\x0c\r"
# Common lines (16 bytes each) that are sent to every task at most, and the buckets they are looked up in.
LOOKUP_LIMIT = 100_000
BUCKETS = 4096


def _line_key(line: Column) -> Column:
    """The compared form of a line: A-Z lower-cased, white space stripped at both ends."""
    # In lines of ASCII alone, lower() does the same as translate(), which looks up every character, in a fraction of the time.
    ascii_only = F.octet_length(line) == F.char_length(line)
    lowered = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(lowered, F.lit(SPACE))


def _key_hash(key: Column) -> list[Column]:
    """128 bits of a line key, so that lines of a large corpus do not collide."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def _is_common(common: DataFrame) -> Callable[[Column], Column]:
    """A test of single line keys against a small table of common ones, which travels as a constant."""
    buckets = [";"] * BUCKETS
    for h1, h2 in common.collect():
        buckets[h1 % BUCKETS] += f"{h1}:{h2};"
    table = F.split(F.lit("\n".join(buckets)), "\n")

    def test(key: Column) -> Column:
        h1, h2 = _key_hash(key)
        return F.contains(F.get(table, F.pmod(h1, F.lit(BUCKETS)).cast("int")), F.concat(F.lit(";"), h1, F.lit(":"), h2, F.lit(";")))

    return test


def _without_join(rows: DataFrame, common: DataFrame) -> DataFrame:
    """Lines tested where they stand: no text is shuffled."""
    test = _is_common(common)
    lines = rows.withColumn("line", F.split("text", "\n", -1))
    # The test reads the key several times. As the element of an array it is made once.
    stay = F.filter("line", lambda line: ~F.exists(F.array(_line_key(line)), test))
    lines = lines.withColumn("stay", stay)
    return lines.select("row", F.size("line").alias("n_lines"), F.size("stay").alias("n_kept"), F.array_join("stay", "\n").alias("text"))


def _with_join(rows: DataFrame, common: DataFrame) -> DataFrame:
    """Places of common lines found by a join on their hashes, then joined to their documents."""
    rows = rows.withColumn("print", F.xxhash64("text"))
    keys = F.transform(F.split("text", "\n", -1), _line_key)
    lines = rows.select("id", "print", F.posexplode(keys).alias("at", "key"))
    hits = lines.select("id", "print", "at", *_key_hash(F.col("key"))).join(common, ["h1", "h2"])
    dropped = hits.groupBy("id", "print").agg(F.collect_set("at").alias("dropped")).toDF("hit_id", "hit_print", "dropped")
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("print") == F.col("hit_print"))
    found = rows.join(dropped, same, "left").withColumn("line", F.split("text", "\n", -1))
    places = F.sequence(F.lit(0), F.size("line") - 1)
    stay = F.array_except(places, F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.transform(stay, lambda at: F.get("line", at))
    return found.select("row", F.size("line").alias("n_lines"), F.size(stay).alias("n_kept"), F.array_join(kept, "\n").alias("text"))


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    result_col: str = "line_dedup",
    lookup_limit: int = LOOKUP_LIMIT,
) -> DataFrame:
    """``docs`` with a struct ``result_col`` of n_lines, n_dropped and text.

    A line goes wherever it stands if its key (see ``_line_key``) has at least
    ``min_chars`` characters and occurs in at least ``min_docs`` rows. The
    other lines stay as they are, in order. A null or empty text is one empty
    line. Every row is a document of its own: repeated rows and null ids are
    counted and returned like any other, and other columns pass through
    (one already named ``result_col`` is replaced).

    Only hashes of lines are shuffled to count them, once per document and
    summed before the exchange, so a line in every document costs one row per
    task. Up to ``lookup_limit`` common lines are sent to every task and tested
    in place; more are joined. Both ways give the same result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.drop(result_col).select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    keys = F.transform(F.split("text", "\n", -1), _line_key)
    once = rows.select(F.explode(F.array_distinct(keys)).alias("key")).where(F.char_length("key") >= min_chars)
    counts = once.select(*_key_hash(F.col("key"))).groupBy("h1", "h2").count()
    common = staged(counts.where(F.col("count") >= min_docs).select("h1", "h2"), "common-lines")
    found = (_without_join if common.count() <= lookup_limit else _with_join)(rows, common)
    n_lines, n_kept = F.col("n_lines").cast("long"), F.col("n_kept").cast("long")
    result = F.struct(n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"), "text")
    return found.select("row.*", result.alias(result_col))


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many are shared by ten documents or more, and a digest of the rest."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    out = drop_common_lines(docs).select("doc_id", "line_dedup.*")
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


COMMON_LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT doc_id, UNNEST(l) AS line, UNNEST(range(len(l))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE c.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common c USING (key)
GROUP BY doc_id
"""
