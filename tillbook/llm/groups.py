"""Groups of rows for Python tasks, with large groups split into pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_groups(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of each `group` so that any two of its members meet in a task of bounded size.

    Adds `cell`, the unit to work on, and `side`. A group of up to
    `block_rows` rows is one cell with side 0. A larger one is cut into g blocks by a hash of
    `member`, and each unordered pair of blocks is a cell: two different blocks
    have sides 0 and 1, a block with itself has side 0 only. A row is thus sent g times, and no cell
    holds more than about twice `block_rows` rows. Groups of one row are left out.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (
        rows.join(sizes, group)
        .withColumn("_g", blocks)
        .withColumn("_own", F.pmod(F.xxhash64(F.lit("block"), member), F.col("_g")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_g") - 1)))
    )
    cell = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("cell", cell).withColumn("side", (F.col("_own") > F.col("_other")).cast("int")).drop(
        "_n", "_g", "_own", "_other"
    )


def by_cell(cells: DataFrame) -> DataFrame:
    """Bring the rows of each cell together and next to each other."""
    return cells.repartition("cell").sortWithinPartitions("cell")


def each_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after the other, from batches sorted by `cell`."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for a, b in zip(cuts, cuts[1:]):
            if waiting and waiting[0].column("cell")[0].as_py() != cell[a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


def cell_runs(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Many whole cells at a time, about `rows` rows, from batches sorted by `cell`; with the bounds of the cells.

    Most cells are small, and a step for each would cost more than its work.
    """
    waiting: list[pa.RecordBatch] = []
    count = 0

    def run(table: pa.Table, last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        cell = table["cell"].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1])
        end = len(cell) if last else int(starts[-1])
        return table.slice(0, end), np.append(starts[starts < end], end), table.slice(end)

    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= rows:
            whole, bounds, rest = run(pa.Table.from_batches(waiting), last=False)
            if whole.num_rows:
                yield whole, bounds
            waiting = rest.to_batches()
            # A cell that fills all of it waits for its end without being looked at for every batch.
            count = 0 if not whole.num_rows else rest.num_rows
    if sum(b.num_rows for b in waiting):
        whole, bounds, _ = run(pa.Table.from_batches(waiting), last=True)
        yield whole, bounds


def pairs_in_cells(bounds: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in the cells of up to `most` rows, as two arrays of places for each distance between them."""
    size = np.diff(bounds)
    end = np.repeat(np.where(size <= most, bounds[1:], 0), size)
    place = np.arange(bounds[-1])
    for distance in range(1, most):
        first = place[place + distance < end]
        if not len(first):
            return
        yield first, first + distance


class Links:
    """Disjoint sets over 0..n-1, for the members of one cell."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> None:
        x, y = self.root[a], self.root[b]
        if x != y:
            self.root[self.root == max(x, y)] = min(x, y)

    def join_all(self, a: int, others: np.ndarray) -> None:
        """Join `a` with each of `others`."""
        roots = np.unique(np.append(self.root[others], self.root[a]))
        self.root[np.isin(self.root, roots)] = roots[0]
