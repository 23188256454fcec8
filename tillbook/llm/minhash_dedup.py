"""Near-duplicate documents by min-max hashing of word shingles, confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.functions.matches import likely_matches
from tillbook.llm.components import connected_components
from tillbook.llm.groups import Links, by_cell, cell_runs, each_cell, pairs_in_cells, split_groups
from tillbook.llm.hashing import mix, shingles, text_batches, words

_SIGNED = "doc_id long, content long, n_shingles long, node long, signature binary"
_SETS = "part long, node long, signature binary, members binary"
_EDGE = "a long, b long"
_SMALL = 8


def near_duplicates(
    docs: DataFrame, width: int = 3, percent: int = 85, bands: int = 32, rows: int = 6, block_rows: int = 1000
) -> DataFrame:
    """Group `docs` (doc_id, text) whose sets of `width`-word shingles overlap by `percent` or more.

    Each random permutation of the shingles gives two signature values, its minimum and its
    maximum, so `bands` x `rows` values take half as many permutations. Documents that agree in all
    rows of any band meet there: at an overlap of 0.85 a pair is missed with
    probability 3e-7, at 0.8 with 6e-5. Those whose whole signatures agree about as well as a link's would are candidates, so
    that pages which share a template but are no copies stay apart. Every link is then confirmed on the full sets:
    100 * intersection >= percent * union.

    Documents with equal sets are one node throughout. Candidates are gathered by
    connected component, the full sets of the candidates alone are moved, and large components are
    compared in pairs of blocks of `block_rows`; only the edges of a spanning forest leave a task.

    Returns one row per input row: doc_id, n_shingles (distinct shingles),
    component_id (smallest doc_id that links reach) and kept (it is that one).
    A text with fewer than `width` words is one shingle. Null, empty and blank texts have
    none and link with nothing. Other columns are ignored; an empty table
    gives an empty result.
    """
    values = bands * rows
    scale, shift = _permutations(values)
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("content", F.xxhash64("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets])
                some = sizes > 0
                signature = _signatures([s for s in sets if len(s)], scale, shift)
                node = np.array([_node(s) for s in sets], dtype=np.int64)
                packed = np.full(len(sets), None, dtype=object)
                packed[some] = [x.tobytes() for x in signature]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), batch.column(2).slice(first, len(sets)), pa.array(sizes, pa.int64()),
                     pa.array(node, pa.int64(), mask=~some), pa.array(packed, pa.binary())],
                    names=["doc_id", "content", "n_shingles", "node", "signature"],
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            wanted = batch.column("node").to_pylist()
            for first, sets in _sets(batch.column("text"), width):
                # Another text can have the same hash, and rows that repeat bring the same set again.
                new = [_node(s) == n and not (n in sent or sent.add(n)) for s, n in zip(sets, wanted[first:])]
                rest = batch.select(["part", "node", "signature"]).slice(first, len(sets)).filter(pa.array(new, pa.bool_()))
                members = pa.array([s.tobytes() for s, ok in zip(sets, new) if ok], pa.binary())
                yield pa.RecordBatch.from_arrays([*rest.columns, members], names=["part", "node", "signature", "members"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            node = cell["node"].to_numpy()
            node, at = np.unique(node, return_index=True)
            if len(node) < 2:
                continue
            cell = cell.take(at)
            signature = np.frombuffer(b"".join(cell["signature"].to_pylist()), dtype="u1").reshape(len(node), values)
            sets = [np.frombuffer(x, dtype=np.uint64) for x in cell["members"].to_pylist()]
            root = _confirmed(signature, sets, percent)
            moved = root != np.arange(len(node))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[moved]), pa.array(node[root[moved]])], names=["a", "b"]
            )

    signed = materialize(slim.mapInArrow(sign, _SIGNED))
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "content")).alias("of"),
        F.first("signature").alias("signature"),
    )
    nodes = materialize(nodes.select("node", "of.doc_id", "of.content", "signature"))
    candidates = connected_components(_alike(nodes, bands, rows, percent))
    some = likely_matches(nodes, candidates, ["node"])
    wanted = materialize(candidates.select("node", F.col("component").alias("part")).join(some, "node"))
    sets = _texts(slim, wanted).select("text", "part", "node", "signature")
    cells = split_groups(materialize(sets.mapInArrow(gather, _SETS)), "part", "node", block_rows)
    links = by_cell(cells.select("cell", "node", "signature", "members")).mapInArrow(confirm, _EDGE)
    components = connected_components(links)

    placed = materialize(
        signed.select("doc_id", "n_shingles", "node")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = materialize(
        placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "doc_id")
    return placed.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def _alike(nodes: DataFrame, bands: int, rows: int, percent: int, block_rows: int = 20_000) -> DataFrame:
    """Edges (a, b) between nodes that share a band and whose signatures agree well enough for a link.

    Each band is compared on its own, so the rows sent grow with the nodes and the bands that they share. Only bands with
    more than `block_rows` nodes are compared in pairs of blocks. The edges connect all such nodes of a band, without every pair.
    """
    least = _least_agreement(bands * rows, percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, bounds in cell_runs(batches):
            node = cells["node"].to_numpy()
            signature = np.frombuffer(b"".join(cells["signature"].to_pylist()), dtype="u1").reshape(len(node), -1)
            found = [np.zeros((2, 0), dtype=np.int64)]
            for i, j in pairs_in_cells(bounds, _SMALL):
                alike = (signature[i] == signature[j]).sum(axis=1) >= least
                found.append(np.stack([i[alike], j[alike]]))
            for start, end in zip(bounds, bounds[1:]):
                if end - start > _SMALL:
                    root = _connected(signature[start:end], least)
                    moved = np.flatnonzero(root != np.arange(len(root)))
                    found.append(start + np.stack([moved, root[moved]]))
            i, j = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[j])], names=["a", "b"])

    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    banded = nodes.select("node", "signature", band.alias("band")).select(
        "node", F.xxhash64("band", F.substring("signature", F.col("band") * rows + 1, F.lit(rows))).alias("bucket")
    )
    # Signatures join only the nodes that have company.
    cells = split_groups(banded, "bucket", "node", block_rows).select("cell", "node")
    return by_cell(cells.join(nodes.select("node", "signature"), "node")).mapInArrow(compare, _EDGE)


def _least_agreement(values: int, percent: int) -> float:
    """Values that two signatures share at least if the sets overlap by `percent`: four standard errors less than expected."""
    share = percent / 100
    return values * (share - 4 * (share * (1 - share) / values) ** 0.5)


def _connected(signature: np.ndarray, least: float) -> np.ndarray:
    """The smallest position that each signature reaches over others that agree with it in `least` values."""
    links = Links(len(signature))
    for i in _most_common_first(signature):
        other = np.flatnonzero(links.root != links.root[i])
        if not len(other) and not links.root.any():
            break
        near = other[(signature[other] == signature[i]).sum(axis=1) >= least]
        if len(near):
            links.join_all(i, near)
    return links.root


def _most_common_first(signature: np.ndarray) -> np.ndarray:
    """Positions of the signatures, those first that agree with most others."""
    common = np.zeros(len(signature))
    for column in signature.T:
        common += np.bincount(column, minlength=256)[column]
    return np.argsort(-common, kind="stable")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `docs` that `wanted` names by doc_id and content (a hash of the text), as many rows can lack a doc_id or share one.

    Most texts have no near copy and are not moved.
    """
    docs = likely_matches(docs, wanted, ["doc_id", "content"])
    named = wanted.withColumnsRenamed({"doc_id": "_id", "content": "_content"})
    same = docs["doc_id"].eqNullSafe(named["_id"]) & (docs["content"] == named["_content"])
    return docs.join(named, same).drop("_id", "_content")


def _permutations(values: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    count = (values + 1) // 2
    scale = random.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return scale, random.integers(0, 2**64, count, dtype=np.uint64)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct shingles of each text, for runs of texts from a row number on."""
    for first, data, bounds in text_batches(column):
        word, begin = words(data, bounds)
        yield first, [np.unique(shingles(word[a:b], width)) for a, b in zip(begin, begin[1:])]


def _node(members: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets only (but for 64-bit chance)."""
    return int(mix(members + np.uint64(len(members))).sum(dtype=np.uint64).astype(np.int64))


def _signatures(sets: list[np.ndarray], scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each permutation over each (non-empty) set, cut to 8 well-mixed bits."""
    out = np.empty((len(sets), 2 * len(scale)), dtype="u1")
    if not sets:
        return out
    flat = np.concatenate(sets)
    begin = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    for i, (a, b) in enumerate(zip(scale, shift)):
        turned = flat * a + b
        for j, ends in enumerate((np.minimum, np.maximum)):
            out[:, 2 * i + j] = mix(ends.reduceat(turned, begin)) & np.uint64(0xFF)
    return out


def _confirmed(signature: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest position that each set reaches over links confirmed on full sets.

    Two sets that are already connected need no comparison. Sets that agree
    with most others come first, so that a text's many copies are joined through
    it. A pair whose signatures agree far less than `percent` is no candidate.
    """
    sizes = np.array([len(s) for s in sets])
    least = _least_agreement(signature.shape[1], percent)
    links = Links(len(sets))
    order = _most_common_first(signature) if len(sets) > 8 else range(len(sets))
    for i in order:
        other = np.flatnonzero(links.root != links.root[i])
        other = other[100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i])]
        for j in other[(signature[other] == signature[i]).sum(axis=1) >= least]:
            if links.root[i] == links.root[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.join(i, j)
    return links.root
