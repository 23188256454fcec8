"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.keys import materialize
from tillbook.llm.components import connected_components
from tillbook.llm.groups import by_cell, cell_runs, pairs_in_cells, split_groups

_CODED = "node long, label int, copies long, size int, codes binary, vector binary"
_FOUND = "node long, links long, root long"
_SMALL = 8


def hash_tables(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """Sign bits per table, and tables.

    With one bit for each doubling of the vectors, a bucket holds as many chance neighbours at any size. The
    tables are as many as let a pair at `threshold` share none with probability `missed` at most; they grow slowly,
    with about the fifth root of the vectors for a cosine of 0.93.
    """
    bits = min(30, max(4, math.ceil(math.log2(max(2, vectors)))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log1p(-shared)))


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.93, missed: float = 1e-4, block_rows: int = 1000, seed: int = 7
) -> DataFrame:
    """Link `vectors` (vec_id, embedding, label) of one label whose cosine is at least `threshold`.

    Equal vectors of one label are one node from the start. In each of several
    hash tables a node's bucket is the signs of its products with random
    hyperplanes (`hash_tables` says how many of both); nodes that share a bucket anywhere are compared exactly, in
    double precision. Ids and codes are dealt first, vectors only for nodes with company in a bucket. Buckets
    beyond `block_rows` nodes are compared in pairs of blocks, and only counts and edges that connect the linked nodes leave a task.

    Returns one row per input row: vec_id, n_links (other rows linked to it),
    component_id (smallest vec_id that links reach) and kept (it is that one).
    A vector without label, null, empty, zero or with null or non-finite
    components links with nothing; so do vectors of different length. Other
    columns are ignored, and an empty table gives an empty result.
    """
    kind = vectors.schema["embedding"].dataType
    dtype = "<f4" if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType) else "<f8"
    slim = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), F.col("label").cast("int")
    )
    fits = F.col("label").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = slim.withColumn("node", F.when(fits, F.xxhash64("label", "v")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("v").alias("v"), F.count(F.lit(1)).alias("copies")
    )
    bits, tables = hash_tables(vectors.count(), threshold, missed)

    def codes_of(x: np.ndarray) -> np.ndarray:
        """The bucket of each row of `x` in each table."""
        planes = np.random.default_rng((seed, x.shape[1])).standard_normal((x.shape[1], tables * bits))
        signs = (x @ planes > 0).reshape(len(x), tables, bits)
        return (signs @ (1 << np.arange(bits))).astype("<u4")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(length).tolist():
                own = batch.filter(pa.array(length == size))
                x = own.column("v").flatten().to_numpy().reshape(-1, size)
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), own.column("label"), own.column("copies"), pa.array(np.full(len(x), size), pa.int32()),
                     pa.array([c.tobytes() for c in codes_of(x)], pa.binary()), pa.array([v.tobytes() for v in x.astype(dtype)], pa.binary())],
                    names=["node", "label", "copies", "size", "codes", "vector"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, bounds in cell_runs(batches):
            packed = cells["vector"].to_pylist()
            sizes, where = np.unique([len(v) for v in packed], return_inverse=True)
            for nth in range(len(sizes)):  # a cell holds vectors of one length
                mine = np.flatnonzero(where == nth)
                yield _links(cells.take(pa.array(mine)), np.unique(np.searchsorted(mine, bounds)))

    def _links(cells: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        node, copies, side, table = (cells[c].to_numpy() for c in ("node", "copies", "side", "table"))
        x = np.frombuffer(b"".join(cells["vector"].to_pylist()), dtype=dtype).reshape(len(node), -1).astype("<f8")
        unit = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        a, b = (np.concatenate(p) for p in zip(*_near_pairs(unit, side, bounds, threshold)))
        # A pair that shares an earlier table is counted there.
        paired, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        codes = codes_of(x[paired]) if len(paired) else np.zeros((0, tables), dtype="<u4")
        i, j = place[:len(a)], place[len(a):]
        fresh = np.arange(len(a))
        for t in range(tables):
            fresh = fresh[(table[a[fresh]] <= t) | (codes[i[fresh], t] != codes[j[fresh], t])]
        links = sum(np.bincount(p[fresh], weights=copies[q[fresh]], minlength=len(node)) for p, q in ((a, b), (b, a)))
        root = _smallest_reached(len(node), a, b)
        return pa.RecordBatch.from_arrays(
            [pa.array(node[paired]), pa.array(links[paired].astype("int64")), pa.array(node[root[paired]])],
            names=["node", "links", "root"],
        )

    coded = materialize(nodes.mapInArrow(code, _CODED))
    bucketed = coded.select(
        "node", "label", "size", "codes", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table")
    ).select("node", "table", F.xxhash64("table", "label", "size", F.substring("codes", F.col("table") * 4 + 1, F.lit(4))).alias("bucket"))
    cells = split_groups(bucketed, "bucket", "node", block_rows).select("cell", "side", "table", "node")
    together = by_cell(cells.join(coded.select("node", "copies", "vector"), "node"))
    found = materialize(together.mapInArrow(compare, _FOUND))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (
        rows.select("vec_id", "node")
        .join(coded.select("node", "copies"), "node", "left")
        .join(links, "node", "left")
        .join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    placed = materialize(placed)
    smallest = materialize(
        placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return placed.join(smallest, "component", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _near_pairs(unit: np.ndarray, side: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs in each cell whose cosine reaches the threshold; of different sides where a cell has two."""
    size = np.diff(bounds)
    halved = np.repeat(np.maximum.reduceat(side, bounds[:-1]) > 0, size)
    yield np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for a, b in pairs_in_cells(bounds, _SMALL):
        near = ((unit[a] * unit[b]).sum(axis=1) >= threshold) & (~halved[a] | (side[a] != side[b]))
        yield a[near], b[near]
    for start, end in zip(bounds[:-1][size > _SMALL], bounds[1:][size > _SMALL]):
        near = np.triu(unit[start:end] @ unit[start:end].T >= threshold, 1)
        if halved[start]:
            near &= side[start:end, None] != side[None, start:end]
        a, b = np.nonzero(near)
        yield a + start, b + start


def _smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each of `n` places reaches over the pairs (a, b)."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least
