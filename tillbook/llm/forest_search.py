"""Nearest neighbours by largest inner product, from a forest of trees over long hash strings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.keys import materialize

_LETTER_BYTES = 2
_POINT = "node long, first long, size int, vector binary, strings binary"
_QUERY = "node long, size int, vector binary, least double, slack double, choices int, letters binary"
_FOUND = "query long, node long, first long, score double"


def search_forest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, letters: int = 3, leaf: int = 4096,
    visited: int = 8192, share: float = 0.125, seed: int = 7,
) -> DataFrame:
    """Find for each of `queries` the `k` of `vectors` (both vec_id, embedding) with the largest inner product.

    Each tree gives a vector a string of `letters` letters; a letter is the axis, with its sign, of a random rotation that
    the vector lies closest to. One more component evens out the vectors' lengths, so that closeness means a large inner product. Sorted
    by their strings, the vectors of a tree that share a prefix stand together. Prefixes grow only where more than `leaf` vectors
    share them, and what the longest prefix leaves together is searched in blocks of that size.

    A query descends to the leaf of its own string in all trees and then ascends in all of them at the same pace, sibling after sibling in the order of
    their closeness, until it has visited `share` of the letters of each level, or more, where `visited` vectors need more. Inner products
    are exact, in double precision. What it finds in the leaf of its own string bounds what the other leaves hand on. A query that finds fewer than `k` visits all leaves of one tree. Up to `leaf` vectors the search is exact.

    Returns query_id, rank (from 1), vec_id and score, equal scores by smaller vec_id. Equal vectors are compared once and stand in
    the result one by one. A query's own row is no candidate; rows that repeat it are. Query rows that repeat are answered once. Vectors that are
    null, empty, zero or hold null or non-finite components take no part, and only vectors of equal length are compared. Candidates without vec_id come
    last among equal scores. Other columns are ignored, and an empty table on either side gives no rows.
    """
    kind = vectors.schema["embedding"].dataType
    double = not (isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType))
    dtype = "<f8" if double else "<f4"
    rows, asked = (_usable(x, double) for x in (vectors, queries))

    nth = F.row_number().over(Window.partitionBy("node").orderBy(F.asc_nulls_last("vec_id")))
    ids = F.sort_array(F.collect_list(F.struct("nth", "vec_id")))
    nodes = materialize(
        rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
        .groupBy("node").agg(F.first("v").alias("v"), ids.alias("ids"))
        .select("node", "v", F.col("ids.vec_id").alias("ids"), F.size("v").alias("size"), _length(F.col("v")).alias("length"))
    )
    asked = materialize(asked.select("vec_id", "node", "v").distinct())
    # One row per length of vectors.
    sizes = {r["size"]: (r["n"], r["length"]) for r in nodes.groupBy("size").agg(F.count("*").alias("n"), F.max("length").alias("length")).collect()}
    some = nodes.orderBy("node").limit(leaf).select("v").toArrow()["v"].to_pylist() if sizes else []
    sample = {s: np.array([v for v in some if len(v) == s], dtype="<f8") for s in sizes}

    def choices(size: int) -> int:
        alphabet = 2 * (size + 1)
        return min(alphabet, int(np.ceil(alphabet * max(share, visited / sizes[size][0]))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own, x in _by_size(batch, sizes):
                scaled = x / sizes[size][1]
                rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
                closeness = _closeness(np.column_stack([scaled, rest]), trees * letters, seed)
                strings = np.stack([c.argmax(axis=1) for c in closeness], axis=1).astype("<u2")
                first = pa.array([i[0] for i in own.column("ids").to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), first, _full(size, len(x)), _packed(x.astype(dtype)), _packed(strings)],
                    names=["node", "first", "size", "vector", "strings"],
                )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own, x in _by_size(batch, sizes):
                count = choices(size)
                closeness = _closeness(np.column_stack([x / np.abs(x).max(axis=1, keepdims=True), np.zeros(len(x))]), trees * letters, seed)
                order = np.stack([np.argsort(-c, axis=1)[:, :count] for c in closeness], axis=1).astype("<u2")
                least, slack = np.full(len(x), -np.inf), _slack(x, sizes[size][1])
                if len(sample[size]) > k:  # at least k other vectors are as near as this
                    least = np.partition(x @ sample[size].T, -k - 1, axis=1)[:, -k - 1] - slack
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), _full(size, len(x)), _packed(x.astype(dtype)), pa.array(least), pa.array(slack), _full(count, len(x)),
                     _packed(order.reshape(len(x), -1))],
                    names=["node", "size", "vector", "least", "slack", "choices", "letters"],
                )

    points = materialize(nodes.select("node", "v", "ids").mapInArrow(spell, _POINT))
    searchers = materialize(asked.select("node", "v").dropDuplicates(["node"]).mapInArrow(rank, _QUERY))
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    leaves, visits = _descend(points.withColumn("tree", every_tree), searchers.withColumn("tree", every_tree), letters, leaf)
    nearby = materialize(_compare(leaves, visits.where("own"), k, dtype))
    found = nearby.unionByName(materialize(_compare(leaves, _bounded(visits.where("not own"), nearby, k), k, dtype)))

    counts = found.groupBy("query").agg(F.count_distinct("node").alias("n"))
    enough = counts.where(F.col("n") > k).select(F.col("query").alias("node"))
    # Equal vectors can make up for different ones that are missing only where no others are left.
    lacking = materialize(searchers.join(enough, "node", "left_anti").where(F.col("size").isin([s for s, (n, _) in sizes.items() if n > leaf])))
    if lacking.take(1):
        one = leaves.where("tree = 0")
        cells = one.select("size", "cell").distinct()
        every = lacking.withColumn("least", F.lit(float("-inf"))).join(cells, "size")
        found = found.unionByName(materialize(_compare(one, every, k, dtype)))
    return _answers(asked.select("vec_id", "node").distinct(), found.distinct(), nodes.select("node", "ids"), k)


def _usable(rows: DataFrame, double: bool) -> DataFrame:
    """The rows with a vector to compare; equal vectors share `node`."""
    kind = "array<double>" if double else "array<float>"
    slim = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("v"))
    fits = F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return slim.where(fits).withColumn("v", F.transform("v", lambda x: x + F.lit(0).cast("float"))).withColumn("node", F.xxhash64("v"))


def _length(v: Column) -> Column:
    """Euclidean length; where squares are too small for a double, the largest component stands for it."""
    most = F.array_max(F.transform(v, lambda x: F.abs(x.cast("double"))))
    return F.greatest(most, F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x)))


def _by_size(batch: pa.RecordBatch, sizes: dict) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The vectors of a batch as matrices, one for each length that is among `sizes`."""
    length = batch.column("v").value_lengths().to_numpy()
    for size in np.unique(length).tolist():
        if size in sizes:
            own = batch.filter(pa.array(length == size))
            yield size, own, own.column("v").flatten().to_numpy().astype("<f8").reshape(-1, size)


@lru_cache(maxsize=64)
def _rotation(size: int, nth: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng((seed, size, nth)).standard_normal((size, size)))[0]


def _closeness(x: np.ndarray, rotations: int, seed: int) -> Iterator[np.ndarray]:
    """For each rotation, how close each row lies to each axis, in both directions."""
    for nth in range(rotations):
        turned = x @ _rotation(x.shape[1], nth, seed)
        yield np.concatenate([turned, -turned], axis=1)


def _slack(x: np.ndarray, longest: float) -> np.ndarray:
    """More than the rounding error of inner products, whatever order they are summed in."""
    return 1e-12 * np.sqrt(x.shape[1]) * np.abs(x).max(axis=1) * longest


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _full(value: int, count: int) -> pa.Array:
    return pa.array(np.full(count, value), pa.int32())


def _descend(points: DataFrame, searchers: DataFrame, letters: int, leaf: int) -> tuple[DataFrame, DataFrame]:
    """Give each point its leaf (`cell`) in each tree, and each searcher the leaves that it visits."""
    points = points.withColumn("prefix", F.lit(b""))
    searchers = searchers.withColumn("prefix", F.lit(b"")).withColumn("own", F.lit(True))
    leaves, visits = [], []
    for depth in range(letters + 1):
        counts = materialize(points.groupBy("size", "tree", "prefix").agg(F.count("*").alias("held")))
        crowded = F.col("held") > leaf if depth < letters else F.lit(False)
        at = ["size", "tree", "prefix"]
        blocks = F.ceil(F.col("held") / leaf).cast("int")
        done = counts.where(~crowded).select(*at, blocks.alias("blocks"))
        cell = F.xxhash64(*at, "block")
        leaves.append(points.join(done, at).withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "node"), "blocks").cast("int")).select(
            "size", "tree", cell.alias("cell"), "node", "first", "vector"))
        visits.append(searchers.join(done, at).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            cell.alias("cell"), "node", "vector", "least", "slack", "own"))
        more = counts.where(crowded).select(*at)
        if not more.take(1):
            break
        string = F.substring("strings", F.col("tree") * letters * _LETTER_BYTES + 1, F.lit((depth + 1) * _LETTER_BYTES))
        points = points.join(more, at).withColumn("prefix", string)
        choice = F.explode(F.sequence(F.lit(0), F.col("choices") - 1))
        place = ((F.col("tree") * letters + depth) * F.col("choices") + F.col("choice")) * _LETTER_BYTES + 1
        searchers = searchers.join(more, at).withColumn("choice", choice).withColumn(
            "prefix", F.concat("prefix", F.substring("letters", place, F.lit(_LETTER_BYTES)))
        ).withColumn("own", F.col("own") & (F.col("choice") == 0))
    return reduce(DataFrame.union, leaves), reduce(DataFrame.union, visits)


def _bounded(visits: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The visits, looking only for what is as near as the `k` others that their searcher has `found` already."""
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    last = found.select("query", "node", "score").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") == k + 1)
    bounds = last.select(F.col("query").alias("node"), F.col("score").alias("_found"))
    return visits.join(bounds, "node", "left").withColumn("least", F.greatest("least", F.col("_found") - F.col("slack")))


def _compare(leaves: DataFrame, visits: DataFrame, k: int, dtype: str) -> DataFrame:
    """The best points of each visited leaf for each of its visitors, as far as they can be among the `k` nearest."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, x = None, [], None
        for batch in batches:
            cells, visiting = batch.column("cell").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            change = (cells[1:] != cells[:-1]) | (visiting[1:] != visiting[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(cells)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if cells[a] != cell:
                    cell, held, x = cells[a], [], None
                if not visiting[a]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    if x is None:
                        own = pa.Table.from_batches(held).combine_chunks()
                        x = _matrix(own["vector"].to_pylist(), dtype)
                        node, first = own["node"].to_numpy(), own["first"].combine_chunks().to_numpy(zero_copy_only=False)
                        null = np.array(own["first"].is_null())
                    for at in range(a, b, 512):
                        some = batch.slice(at, min(512, b - at))
                        q, p, score = _nearest(_matrix(some.column("vector").to_pylist(), dtype), x, some.column("least").to_numpy(), k)
                        yield pa.RecordBatch.from_arrays(
                            [some.column("node").take(pa.array(q)), pa.array(node[p]), pa.array(np.where(null[p], 0, first[p]).astype("int64"), mask=null[p]),
                             pa.array(score)],
                            names=["query", "node", "first", "score"],
                        )

    held = leaves.select("cell", F.lit(False).alias("visits"), "node", "first", "vector", F.lit(0.0).alias("least"))
    visitors = visits.select("cell", F.lit(True).alias("visits"), "node", F.lit(None).cast("long").alias("first"), "vector", "least")
    together = held.union(visitors).repartition("cell").sortWithinPartitions("cell", "visits")
    return together.mapInArrow(compare, _FOUND)


def _matrix(packed: list[bytes], dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=dtype).reshape(len(packed), -1).astype("<f8")


def _nearest(q: np.ndarray, x: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in `q` and `x` of the pairs that may be among the nearest, and their inner products."""
    rough = q @ x.T
    if x.shape[0] > k + 1:
        slack = _slack(q, np.sqrt(x.shape[1]) * np.abs(x).max())
        least = np.maximum(least, np.partition(rough, -k - 1, axis=1)[:, -k - 1] - slack)
    a, b = np.nonzero(rough >= least[:, None])
    # Row by row, so that equal vectors get equal scores in whatever leaf they are.
    return a, b, (q[a] * x[b]).sum(axis=1)


def _answers(asked: DataFrame, found: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """The `k` best rows of each query row, from the best distinct vectors of its own vector."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("first"))
    best = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1).select("query", "node", "score")
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    pairs = best.join(nodes, "node").join(asked, "query")
    own = F.when(F.col("query") == F.col("node"), F.array_position("ids", F.col("query_id"))).otherwise(0)
    others = F.filter("ids", lambda x, i: i + 1 != F.col("own"))
    rows = pairs.withColumn("own", own).select("query_id", "query", "score", F.explode(others).alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
