"""Written intermediate tables, and whole groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeloom.session import checkpoint_root, new_run_id


def staged(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there.

    The upstream plan runs once, a lost executor costs a re-read, and a join
    over the written table starts with its own exchange, so adaptive execution
    can split its skewed partitions or broadcast it by its measured size. With
    ``by``, rows of different values of that column lie in different folders,
    so a filter on it reads only its own.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{new_run_id()}"
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Cut batches sorted by ``keys`` so that no group is torn apart.

    Yields (table, False) with whole groups only. A group of more than
    ``most`` rows comes alone as (table, True), in as many pieces as it has
    batches, so memory stays bounded whatever its size.
    """

    def edges(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            column = table.column(key).combine_chunks()
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.flatnonzero(new) + 1

    held, hot = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if hot is not None:
            size = int(edges(pa.concat_tables([hot, table]).combine_chunks())[:1].sum() or table.num_rows + 1) - 1
            if size:
                yield table.slice(0, size), True
            if size == table.num_rows:
                continue
            table, hot = table.slice(size), None
        table = pa.concat_tables([held, table]) if held is not None else table
        cuts = edges(table)
        last = int(cuts[-1]) if len(cuts) else 0
        if last:
            yield table.slice(0, last), False
        held = table.slice(last)
        if held.num_rows > most:
            yield held, True
            held, hot = None, held.slice(0, 1)
    if held is not None:
        yield held, False


def group_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    """For each row of a sorted table, the position after the last row of its group."""
    n = table.num_rows
    new = np.zeros(n, bool)
    for key in keys:
        column = table.column(key).combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(new)
    return np.r_[starts, n][np.cumsum(new)]
