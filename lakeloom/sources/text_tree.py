"""Search text files of any size below a folder, with line numbers.

Large files are read in parts by different tasks. A line belongs to the part in
which it starts. Every part reports how many lines it has, so a line's number in
its file follows from the parts before it, and no file is read twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeloom.session import materialize

PART_BYTES = 64 << 20
LINES_AT_ONCE = 10_000
LINE_END = re.compile(rb"\r\n|\r|\n")
_ROWS = "file string, part long, place long, line string, lines long, error string"


def list_files(root: str) -> list[tuple[str, int]]:
    """(path below ``root``, size) of every file at any depth, hidden names included."""
    system, base = fs.FileSystem.from_uri(root)
    found = system.get_file_info(fs.FileSelector(base, recursive=True))
    return [(f.path[len(base.rstrip("/")) + 1 :], f.size) for f in found if f.type == fs.FileType.File]


def lines_of_part(file: pa.NativeFile, start: int, stop: int) -> list[bytes]:
    """The lines that start from byte ``start`` up to ``stop``, without their ends (LF, CR LF or CR)."""
    before = min(start, 1)
    data = file.read_at(stop - start + before, start - before)
    first = 0
    if before:
        # The byte before tells whether a line starts here; an end may also reach over the border.
        found = LINE_END.search(data)
        if not found or found.end() >= len(data):
            return []
        first = found.end()
    at, more = stop, b""
    pieces = [data[first:]]
    while not pieces[-1].endswith((b"\n", b"\r")) and (more := file.read_at(1 << 20, at)):
        found = LINE_END.search(more)
        pieces.append(more[: found.end()] if found else more)
        at += len(more)
        if found:
            break
    return b"".join(pieces).splitlines()


def read_tree(spark: SparkSession, root: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """All lines of all files, as (file, part, place, line), and per part a row with its number of ``lines``.

    Text that is not UTF-8 keeps its readable characters. A part that cannot be read gives a row with ``error``.
    """
    parts = [(name, i, start, min(start + part_bytes, size)) for name, size in list_files(root) for i, start in enumerate(range(0, size, part_bytes))]
    names = ["file", "part", "place", "line", "lines", "error"]

    def rows(name: str, part: int, lines: list[bytes] | None, start: int = 0, total: int | None = None, error: str | None = None) -> pa.RecordBatch:
        texts = [x.decode("utf-8", "replace") for x in lines or []] if lines is not None else [None]
        n = len(texts)
        columns = [pa.array([name] * n, pa.string()), pa.array([part] * n, pa.int64()), pa.array(range(start, start + n), pa.int64())]
        columns += [pa.array(texts, pa.string()), pa.array([total] * n, pa.int64()), pa.array([error] * n, pa.string())]
        return pa.record_batch(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for name, part, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                try:
                    with system.open_input_file(f"{base.rstrip('/')}/{name}") as file:
                        lines = lines_of_part(file, start, stop)
                except OSError as err:
                    yield rows(name, part, None, error=str(err))
                    continue
                for i in range(0, len(lines), LINES_AT_ONCE):
                    yield rows(name, part, lines[i : i + LINES_AT_ONCE], i)
                yield rows(name, part, None, total=len(lines))

    table = spark.createDataFrame(parts, "file string, part long, start long, stop long")
    return table.repartition(max(1, len(parts))).mapInArrow(run, _ROWS)


def search_tree(spark: SparkSession, root: str, regex: str, part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """((file, line_no, line), (file, error)): lines in which ``regex`` matches anywhere, and files that could not be read."""
    found = materialize(read_tree(spark, root, part_bytes).where(F.col("line").isNull() | F.col("line").rlike(regex)))
    unreadable = found.where("error IS NOT NULL").groupBy("file").agg(F.min("error").alias("error"))
    before = F.sum("lines").over(W.partitionBy("file").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    parts = found.where("lines IS NOT NULL").select("file", "part", F.coalesce(before, F.lit(0)).alias("before"))
    lines = found.where("line IS NOT NULL").join(parts, ["file", "part"]).join(unreadable, "file", "left_anti")
    return lines.select("file", (F.col("before") + F.col("place") + 1).alias("line_no"), "line"), unreadable
