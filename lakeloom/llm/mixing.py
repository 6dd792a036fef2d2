"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Each source is a shuffled stream of words, cut into blocks of equal length.
Slot k of the mixture has the point frac(k * golden ratio); the source whose
share of the unit interval holds the point supplies the slot, with its next
block. Every stretch of the mixture then has nearly the target proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged
from lakeloom.tables import load

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# Words of a block, and the least number of blocks of a source that has as many words.
BLOCK_WORDS = 1024
LEAST_BLOCKS = 256
# Documents whose sizes are added up in one window, and slots that are ranked in one.
WINDOW_DOCS = 8192
WINDOW_SLOTS = 1 << 16
# Cells of the unit interval by which slots find their source.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: list[float], volume: float, max_passes: int) -> DataFrame:
    """One row per source: number, size, documents, and the words the mixture should take from it.

    ``sizes`` has source and size. Sources in code-point order, null last, get
    the ``weights`` in turn and share ``volume`` times all words by weight; no
    source gives more than ``max_passes`` times its words, and what is over is
    shared by the others. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("number", number).withColumn("weight", F.get(cycle, F.col("number") % len(weights)))
    cap = F.col("source_size") * F.lit(float(max_passes))
    level = cap / F.col("weight")
    order = Window.orderBy("level", "number")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(volume))
    ranked = weighed.withColumn("cap", cap).withColumn("level", level).withColumn("rate", (wanted - before) / open_weight)
    rate = F.min_by(F.when(F.col("rate") <= F.col("level"), F.col("rate")), F.when(F.col("rate") <= F.col("level"), F.col("level")))
    target = F.coalesce(F.least("cap", F.col("weight") * rate.over(everything)), F.col("cap"))
    return ranked.withColumn("target", target).select("source", "number", "source_size", "docs", "target")


def _slots(sources: DataFrame, max_passes: int) -> DataFrame:
    """(number, block, pass, slot): which block of which source each slot of the mixture takes."""
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    shares = sources.withColumn("share", share)
    total = shares.agg(F.sum("share")).first()[0] or 0.0
    n_slots = round(total)
    upto = F.sum("share").over(Window.orderBy("number")) / F.lit(max(total, 1.0))
    spans = shares.withColumn("high", upto).withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    last = F.when(F.col("number") == F.max("number").over(Window.partitionBy()), 1.0).otherwise(F.col("high"))
    cells = F.sequence((F.col("low") * CELLS).cast("int"), (F.col("high") * CELLS).cast("int"))
    spans = staged(spans.withColumn("high", last).select("number", "blocks", "low", "high", F.explode(cells).alias("cell")), "spans")

    # Two products of moderate size keep the fraction exact for very long schedules.
    far, near = F.floor(F.col("id") / (1 << 20)), F.col("id") % (1 << 20)
    point = (far * F.lit(GOLDEN * (1 << 20) % 1) + near * F.lit(GOLDEN)) % 1
    slots = sources.sparkSession.range(0, n_slots, 1, 1 + n_slots // 2_000_000).select(F.col("id").alias("slot"), point.alias("point"))
    slots = slots.withColumn("cell", (F.col("point") * CELLS).cast("int")).join(spans, "cell")
    slots = slots.where("point >= low AND point < high").withColumn("stretch", F.floor(F.col("slot") / WINDOW_SLOTS))
    slots = slots.select("number", "blocks", "slot", "stretch")
    counts = slots.groupBy("number", "stretch").count()
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("number", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    ranked = slots.withColumn("inside", inside).join(counts, ["number", "stretch"]).withColumn("rank", F.col("earlier") + F.col("inside"))
    turn = F.floor(F.col("rank") / F.col("blocks"))
    return ranked.select("number", (F.col("rank") % F.col("blocks")).alias("block"), turn.alias("pass"), "slot").where(turn < max_passes)


def _placed(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document with its first word's position in the shuffled stream of its source."""
    known = sources.withColumnRenamed("source", "source_name")
    shuffled = F.xxhash64("id", "size")
    share = F.shiftrightunsigned(shuffled, 11) / F.lit(float(1 << 53))
    part = F.floor(share * F.ceil(F.col("docs") / WINDOW_DOCS))
    docs = sized.join(known, F.col("source").eqNullSafe(F.col("source_name"))).withColumn("mixed", shuffled).withColumn("part", part)
    sums = docs.groupBy("number", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("number", "part").orderBy("mixed", "id")
    inside = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = docs.withColumn("at", F.row_number().over(order)).withColumn("inside", inside)
    return docs.join(sums, ["number", "part"]).withColumn("start", F.col("earlier") + F.col("inside"))


def _pieces(docs: DataFrame) -> DataFrame:
    """One row per document and block it reaches into, with the words it has there; block is null for no words."""
    # The first `longer` blocks have one word more than the others.
    short, longer = F.floor(F.col("source_size") / F.greatest("blocks", F.lit(1))), F.col("source_size") % F.greatest("blocks", F.lit(1))
    docs = docs.withColumn("short", short).withColumn("longer", longer)

    def block_of(word: Column) -> Column:
        edge = F.col("longer") * (F.col("short") + 1)
        after = F.col("longer") + F.floor((word - edge) / F.greatest("short", F.lit(1)))
        return F.when(word < edge, F.floor(word / (F.col("short") + 1))).otherwise(after).cast("long")

    def first_word(block: Column) -> Column:
        return block * F.col("short") + F.least(block, F.col("longer"))

    end = F.col("start") + F.col("size")
    reach = F.when(F.col("size") > 0, F.sequence(block_of(F.col("start")), block_of(end - 1)))
    rows = docs.select("*", F.explode_outer(reach).alias("block"))
    words = F.least(end, first_word(F.col("block") + 1)) - F.greatest("start", first_word(F.col("block")))
    return rows.withColumn("words", words)


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    volume: float = 1.5,
    max_passes: int = 2,
) -> DataFrame:
    """(id, size, source_size, target, pass, slot, taken): what the mixture takes of each document in each pass.

    ``size`` counts the words of the text (0 for a null or blank one),
    ``target`` is the number of words wanted from the document's source,
    ``slot`` the place in the mixture where the document's part begins. Every
    row of ``docs`` appears at least once; where nothing is taken, pass and
    slot are null and taken is 0. No document is taken more than
    ``max_passes`` times. The plan depends on ids, sizes and sources only, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least("source_size", F.lit(LEAST_BLOCKS)))
    sources = staged(source_targets(sized, list(weights), volume, max_passes).withColumn("blocks", blocks), "sources")
    pieces = _pieces(_placed(sized, sources))
    taken = pieces.join(_slots(sources, max_passes), ["number", "block"], "left")
    keys = ["number", "part", "at", "id", "size", "source_size", "target", "pass"]
    words = F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)).alias("taken")
    parts = taken.groupBy(*keys).agg(F.min("slot").alias("slot"), words)
    return parts.select("id", "size", "source_size", "target", "pass", "slot", "taken", "number", "part", "at")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **plan) -> DataFrame:
    """The mixture itself: the columns of ``docs`` plus slot and taken, one row per document and pass.

    The text holds the ``taken`` words of that pass, which are the first ones
    where a pass ends inside the document. Sort by slot to read the mixture in
    its order. Columns of ``docs`` named slot or taken are replaced.
    """
    plain = docs.drop("slot", "taken")
    rows = plain.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("mix_row"))
    rows = staged(rows, "mixed-rows")
    fields = [F.col(f"row.`{c}`").alias(n) for c, n in ((text_col, "text"), (source_col, "source"))]
    parts = mixing_plan(rows.select("mix_row", *fields), "mix_row", **plan).where("taken > 0")
    joined = rows.join(parts.select(F.col("id").alias("mix_row"), "size", "slot", "taken"), "mix_row")
    text = F.col(f"row.`{text_col}`")
    words = F.split(F.ltrim(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")).otherwise(text)
    columns = [cut.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in plain.columns]
    return joined.select(*columns, "slot", "taken")


def sources_mixed_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a mixture of one and a half times the corpus takes."""
    plan = mixing_plan(load(spark, tables_dir, "documents"))
    per_doc = plan.groupBy("number", "part", "at", "id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
    return per_doc.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
