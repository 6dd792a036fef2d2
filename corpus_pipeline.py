"""Clean and mix a document corpus as language-model training data, stage by stage.

Each stage takes (spark, docs, tables_dir), works on everything the stage
before it kept, and returns a DataFrame. ``run`` writes each result as Parquet
below the shared checkpoint folder and reads it back for the next stage, so a
failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.decontamination import contaminated_documents
from lakeloom.llm.line_dedup import drop_common_lines
from lakeloom.llm.mixing import mixed_documents
from lakeloom.llm.quality import score_quality
from lakeloom.llm.simhash_dedup import near_duplicates
from lakeloom.llm.staging import staged
from lakeloom.tables import load


def _numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every document under a number of its own, since ids may be null or repeated.

    ``docs`` is a written table, so each reading of it numbers its rows alike.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def _without(numbered: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    return numbered.join(staged(rows, name), "row", "left_anti").select("doc.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labelled documents, does not reject."""
    numbered = _numbered(docs)
    labels = load(spark, tables_dir, "labels").select("doc_id", "quality")
    labels = numbered.select("row", F.col("doc.doc_id").alias("doc_id")).join(labels, "doc_id").select("row", "quality")
    bad = score_quality(numbered, labels, "row", "doc.text").where("predicted = 0").select(F.col("doc_id").alias("row"))
    return _without(numbered, bad, "rejected")


def remove_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share.

    Of documents that would lose their whole text, the one with the smallest id
    stays for each distinct text, unchanged: ten copies of a document make all
    its lines common, and one of them is worth keeping. ``n_chars`` follows the
    new text.
    """
    left, dropped = F.col("line_dedup.text"), F.col("line_dedup.n_dropped") > 0
    lost = dropped & ~left.rlike(r"[^\x20\x09-\x0D]")
    text = F.when(dropped & ~lost, left).otherwise(F.col("doc.text"))
    columns = {"text": text, "n_chars": F.char_length(text).cast("long")}
    doc = F.struct(*[(columns[c] if c in columns else F.col("doc").getField(c)).alias(c) for c in docs.columns])
    cleaned = drop_common_lines(docs.select(F.struct("*").alias("doc")), "doc.doc_id", "doc.text")
    cleaned = cleaned.select(F.monotonically_increasing_id().alias("row"), lost.alias("lost"), doc.alias("doc"))
    cleaned = staged(cleaned, "cleaned-documents")
    whole = cleaned.where("lost")
    smallest = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row"))["row"]
    first = whole.groupBy(F.xxhash64("doc.text"), F.xxhash64(F.lit(1), "doc.text")).agg(smallest.alias("row")).select("row")
    kept = whole.join(staged(first, "first-copies"), "row", "left_semi")
    return cleaned.where("NOT lost").unionByName(kept).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; documents without an id come last."""
    numbered = _numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = near_duplicates(numbered.withColumn("order", order), "order", "doc.text")
    return _without(numbered, groups.where("doc_id != component_id").select("doc_id.row"), "near-copies")


def remove_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    numbered = _numbered(docs)
    found = contaminated_documents(numbered, load(spark, tables_dir, "benchmark"), "row", "doc.text")
    return _without(numbered, found.select(F.col("doc_id").alias("row")).distinct(), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mixture: a row per document and pass, with its place (slot) and its number of words (taken)."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_common_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_contaminated_documents),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the mixture."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
