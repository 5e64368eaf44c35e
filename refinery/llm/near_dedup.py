"""Near-duplicate groups of documents with an LSH forest over MinHash signatures.

Documents with the same set of word shingles are one node.  Every node has a signature of minimum
hashes.  Each tree of the forest sorts the nodes by another order of the signature's components, so
that similar nodes share a long prefix.  In every tree a node is compared with the neighbour of the
longest common prefix and with the most central nodes of its region.  Central nodes matter in large
families of near copies, where most members are linked only through the least edited ones.

The search takes several passes, and each compares only nodes that earlier links have not joined.  The
first uses a few trees and one central node per region, which joins most of a large family with a few
comparisons per member.  The second uses the whole forest.  Groups that met others in a crowded region,
where not all nodes were compared, are searched again until a pass adds no link.  These passes split the
regions at every depth and weigh nodes of small groups most, so that the leaders are those nearest to
documents still outside a large group.

The number of comparisons in a pass is linear in nodes and trees whatever the size of a family, and
every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import connected_components
from refinery.llm.shingles import shingle_sets
from refinery.llm.skew import join_groups
from refinery.llm.storage import stored
from refinery.operators.joins import broadcast_if_small

COMPONENTS = 64
#: Trees of the forest, and those of the first pass.
TREES, FIRST_TREES = 32, 4
#: Components in a tree's sort key, and the least common prefix of a region.
KEY_DEPTH, LEAST_DEPTH = 8, 3
#: Most central nodes of a region that all its nodes are compared with.
LEADERS = 3
#: Most central nodes that a partition proposes as leaders of a region it shares with others.
PROPOSED = 16
#: Candidates whose signatures agree less than this below the threshold are not confirmed; the
#: estimate's standard error is about 0.055, so a true link is lost with odds below 1 in 5,000.
ESTIMATE_SLACK = 0.2

_SEEDS = np.random.default_rng(5).integers(1, 2**63, COMPONENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.array([np.random.default_rng([7, tree]).permutation(COMPONENTS)[:KEY_DEPTH] for tree in range(TREES)])



class _Search(NamedTuple):
    """One pass over the forest: regions are runs of nodes with a common prefix of each of ``depths``.
    With ``marks``, the smallest nodes of groups that meet in crowded regions are also paired with themselves."""

    threshold: float
    trees: int
    leaders: int
    depths: range
    marks: bool = False


_BLOBS = [("ids", pa.binary()), ("sizes", pa.binary()), ("components", pa.binary()), ("sketches", pa.binary())]
#: Candidate pairs, and with ``region`` the sections of regions, whose first and last node are a and b.
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("region", pa.int64()), ("start", pa.binary()), ("ends", pa.binary()), ("counts", pa.binary()), *_BLOBS])
_LEADERS = pa.schema([("region", pa.int64()), ("bounds", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))), *_BLOBS])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set of shingle hashes."""
    least = [(shingles[i : i + 2048, None] * _SEEDS).min(axis=0) for i in range(0, len(shingles), 2048)]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(signature(shingles).tobytes() if len(shingles) else b"")
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )

    return run


def _plant(trees: int):
    """One row per node and tree: the tree's sort key and a sketch of four bits per component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                full = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint32).reshape(len(rows), COMPONENTS)
                keys = (full[:, _ORDERS[:trees]] >> 16).astype(">u2").tobytes()
                low = (full & 15).astype(np.uint8)
                sketches = np.repeat(low[:, ::2] * 16 + low[:, 1::2], trees, axis=0).tobytes()
                fixed = lambda data, width: pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows) * trees, [None, pa.py_buffer(data)])
                yield pa.record_batch(
                    [
                        pa.array(np.tile(np.arange(trees, dtype=np.int32), len(rows))),
                        fixed(keys, 2 * KEY_DEPTH).cast(pa.binary()),
                        pa.array(np.repeat(rows.column(0).to_numpy(), trees)),
                        pa.array(np.repeat(rows.column(1).to_numpy(), trees)),
                        fixed(sketches, COMPONENTS // 2).cast(pa.binary()),
                        pa.array(np.repeat(rows.column(3).to_numpy(), trees)),
                        pa.array(np.repeat(rows.column(4).to_numpy(), trees)),
                    ],
                    names=["tree", "key", "doc_id", "n_shingles", "sketch", "component", "members"],
                )

    return run


class _Nodes(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    components: np.ndarray
    sketches: np.ndarray

    def at(self, rows: np.ndarray) -> _Nodes:
        return _Nodes(*(column[rows] for column in self))

    @staticmethod
    def joined(rows: list[dict]) -> _Nodes:
        ids, sizes, components = (np.frombuffer(b"".join(r[k] for r in rows), np.int64) for k in ("ids", "sizes", "components"))
        return _Nodes(ids, sizes, components, np.frombuffer(b"".join(r["sketches"] for r in rows), np.uint8).reshape(-1, COMPONENTS))


def _unpacked(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), COMPONENTS)


def _close_pairs(threshold: float, x: _Nodes, y: _Nodes) -> np.ndarray:
    """The pairs of x and y, row by row, that may link two components, as ids with the smaller first."""
    close = (x.components != y.components) & ((x.sketches == y.sketches).mean(axis=1) >= threshold - ESTIMATE_SLACK)
    close &= np.minimum(x.sizes, y.sizes) >= threshold * np.maximum(x.sizes, y.sizes) - 1e-9
    return np.sort(np.stack([x.ids[close], y.ids[close]], axis=1), axis=1)


def _marks(nodes: _Nodes, leaders: _Nodes) -> np.ndarray:
    """The groups that meet another group's leader in a region, and those of these leaders, by their smallest node paired with itself."""
    apart = nodes.components != leaders.components
    return np.repeat(np.unique(np.concatenate([nodes.components[apart], leaders.components[apart]]))[:, None], 2, axis=1)


def _region_names(tree: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """A 64-bit name for each tree and prefix; the prefix's components are the last axis."""
    name = tree.astype(np.uint64) + np.uint64(1)
    for c in range(prefix.shape[-1]):
        name = (name ^ prefix[..., c].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(32)
    return name.view(np.int64)


def _agreement(counts: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """How often the nodes counted by component and value agree with each sketch."""
    return sum(counts[c][sketches[:, c]] for c in range(COMPONENTS))


def _section(name: int, start: bytes, nodes: _Nodes, weights: np.ndarray) -> dict:
    """What one partition knows of a region that may go on in others."""
    counts = np.stack([np.bincount(nodes.sketches[:, c], weights, 16) for c in range(COMPONENTS)])
    best = nodes.at(np.lexsort((nodes.ids, -_agreement(counts, nodes.sketches)))[:PROPOSED])
    blobs = {"ends": nodes.components[[0, -1]], "counts": counts} | best._asdict()
    return {"a": nodes.ids[0], "b": nodes.ids[-1], "region": name, "start": start} | {k: v.tobytes() for k, v in blobs.items()}


def _neighbours(search: _Search):
    """Candidate pairs among nodes sorted by tree and key, and the sections of regions at both ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        wide = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(len(rows), -1)
        tree, keys = rows["tree"].to_numpy(), wide("key", ">u2")
        nodes = _Nodes(*(rows[c].to_numpy() for c in ("doc_id", "n_shingles", "component")), _unpacked(wide("sketch", np.uint8)))
        weights = 1 / rows["members"].to_numpy().astype(float) ** 2
        common = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1) * (tree[1:] == tree[:-1])
        near = np.flatnonzero(common >= LEAST_DEPTH)
        found, sections = [_close_pairs(search.threshold, nodes.at(near), nodes.at(near + 1))], []
        around = np.full(len(rows), len(rows) + 1)
        for depth in search.depths:
            region = np.concatenate([[0], np.cumsum(common < depth)])
            members = np.bincount(region)[region]
            crowded = np.flatnonzero((members > 2) & (members < around))  # else the leaders are those of the depth before
            around = members
            if len(crowded):
                _, of = np.unique(region[crowded], return_inverse=True)
                central = np.zeros(len(crowded))
                for c in range(COMPONENTS):  # the weight of the region's nodes that have the same value
                    value = of * 16 + nodes.sketches[crowded, c]
                    central += np.bincount(value, weights[crowded])[value]
                order = np.lexsort((nodes.ids[crowded], -central, of))
                starts = np.flatnonzero(np.diff(of[order], prepend=-1))
                last = np.diff(starts, append=len(order)) - 1
                for rank in range(search.leaders):
                    leader = crowded[order[starts + np.minimum(rank, last)]]
                    found.append(_close_pairs(search.threshold, nodes.at(crowded), nodes.at(leader[of])))
                if search.marks:
                    partly = members[crowded] > search.leaders + 1
                    found.append(_marks(nodes.at(crowded[partly]), nodes.at(crowded[order[starts]][of[partly]])))
            for end in {0, int(region[-1])}:
                own = np.flatnonzero(region == end)
                name = _region_names(tree[own[:1]], keys[own[:1], :depth])[0]
                sections.append(_section(name, keys[own[0]].tobytes(), nodes.at(own), weights[own]))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]} | {f.name: pa.nulls(len(pairs), f.type) for f in list(_FOUND)[2:]}, _FOUND)
        yield pa.RecordBatch.from_pylist(sections, _FOUND)

    return run


def _leaders(sections: pa.Table) -> pa.Table:
    """The most central nodes of a region that several partitions share, and the pairs next to each other across their bounds."""
    parts = sorted(sections.to_pylist(), key=lambda s: (s["start"], s["a"]))
    if len(parts) == 1:
        return _LEADERS.empty_table()
    nodes = _Nodes.joined(parts)
    counts = sum(np.frombuffer(s["counts"]) for s in parts).reshape(COMPONENTS, 16)
    best = nodes.at(np.resize(np.lexsort((nodes.ids, -_agreement(counts, nodes.sketches)))[:LEADERS], LEADERS))
    blobs = {k: v.tobytes() for k, v in best._asdict().items()}
    bounds = [{"a": min(x["b"], y["a"]), "b": max(x["b"], y["a"])} for x, y in pairwise(parts) if x["ends"][8:] != y["ends"][:8]]
    return pa.Table.from_pylist([{"region": parts[0]["region"], "bounds": bounds} | blobs], _LEADERS)


def _meetings(search: _Search, shared: Broadcast):
    """Candidate pairs of every node with the leaders of its regions that several partitions share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions, leaders = shared.value
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                full = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint32).reshape(len(rows), COMPONENTS)
                nodes = _Nodes(*(rows.column(i).to_numpy() for i in (0, 1, 3)), (full & 15).astype(np.uint8))
                found = []
                for depth in search.depths:
                    names = _region_names(np.arange(search.trees), full[:, _ORDERS[: search.trees, :depth]] >> 16)
                    at = np.minimum(np.searchsorted(regions, names), len(regions) - 1)
                    node, tree = np.nonzero(regions[at] == names)
                    first = at[node, tree] * LEADERS
                    found += [_close_pairs(search.threshold, nodes.at(node), leaders.at(first + rank)) for rank in range(search.leaders)]
                    if search.marks:
                        found.append(_marks(nodes.at(node), leaders.at(first)))
                pairs = np.unique(np.concatenate(found), axis=0)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def _candidates(nodes: DataFrame, search: _Search) -> DataFrame:
    """Distinct pairs of nodes that may link two components, and the marked groups' smallest nodes paired with themselves.

    A region may lie in several partitions of the sorted forest.  Each of them then proposes its most
    central nodes, the region's leaders are chosen among all proposals, and all its nodes meet them."""
    forest = nodes.mapInArrow(_plant(search.trees), "tree int, key binary, doc_id long, n_shingles long, sketch binary, component long, members long")
    found = stored(
        forest.repartitionByRange("tree", "key", "doc_id")
        .sortWithinPartitions("tree", "key", "doc_id")
        .mapInArrow(
            _neighbours(search),
            "a long, b long, region long, start binary, ends binary, counts binary, ids binary, sizes binary, components binary, sketches binary",
        ),
        "neighbours",
    )
    leaders = stored(
        found.where("region IS NOT NULL")
        .groupBy("region")
        .applyInArrow(_leaders, "region long, bounds array<struct<a:long,b:long>>, ids binary, sizes binary, components binary, sketches binary"),
        "leaders",
    )
    pairs = found.where("region IS NULL").select("a", "b").union(leaders.select(F.inline("bounds")))
    # A few rows per partition of the forest.
    chosen = leaders.drop("bounds").orderBy("region").toArrow()
    if len(chosen):
        shared = nodes.sparkSession.sparkContext.broadcast((chosen["region"].to_numpy(), _Nodes.joined(chosen.to_pylist())))
        pairs = pairs.union(nodes.mapInArrow(_meetings(search, shared), "a long, b long"))
    return stored(pairs.distinct(), "candidates")


def _confirmed(width: int, percent: int):
    """Pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(rows: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of documents that reach the threshold."""
    wanted = stored(pairs.select(F.col("a").alias("wanted")).union(pairs.select("b")).distinct(), "compared")
    texts = rows.join(broadcast_if_small(wanted), F.col("doc_id") == F.col("wanted"), "left_semi").select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(_confirmed(width, percent), "a long, b long"), "confirmed")


def _placed(nodes: DataFrame, roots: DataFrame, n: int) -> DataFrame:
    """The nodes with their present component and its number of members."""
    sizes = stored(roots.groupBy(F.col("root").alias("component")).agg((F.count("*") + 1).alias("members")), "sizes")
    placed = nodes.join(roots, F.col("node_id") == F.col("node"), "left").withColumn("component", F.coalesce("root", "node_id"))
    placed = join_groups(placed.select("node_id", "n_shingles", "signature", "component"), sizes, "component", "members", n, "left")
    return stored(placed.select("node_id", "n_shingles", "signature", "component", F.coalesce("members", F.lit(1)).alias("members")), "placed")


def _roots(rows: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """One row (node, root) for every linked node but the roots."""
    n, one = nodes.count(), F.lit(1).cast("long").alias("members")
    whole = range(LEAST_DEPTH, LEAST_DEPTH + 1)
    alone = nodes.select("node_id", "n_shingles", "signature", F.col("node_id").alias("component"), one)
    pairs = _candidates(alone, _Search(percent / 100, FIRST_TREES, 1, whole))
    roots = connected_components(_links(rows, pairs, width, percent))

    placed = _placed(nodes, roots, n)
    alike = placed.select("node_id", "n_shingles", "signature", "component", one)
    pairs = _candidates(alike, _Search(percent / 100, TREES, LEADERS, whole, marks=True))
    roots = connected_components(roots.toDF("a", "b").union(_links(rows, pairs.where("a <> b"), width, percent)))

    marked = pairs.where("a = b").select(F.col("a").alias("node_id"))
    open_groups = stored(placed.join(broadcast_if_small(marked), "node_id", "left_semi").select("component", "members").distinct(), "open")
    crowd = stored(join_groups(placed.drop("members"), open_groups, "component", "members", n).select("node_id", "n_shingles", "signature"), "crowd")
    while not crowd.isEmpty():
        pairs = _candidates(_placed(crowd, roots, n), _Search(percent / 100, TREES, LEADERS, range(LEAST_DEPTH, KEY_DEPTH + 1)))
        if pairs.isEmpty():
            break
        links = _links(rows, pairs, width, percent)
        if links.isEmpty():
            break
        roots = connected_components(roots.toDF("a", "b").union(links))
    return roots


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % shared shingles.

    One row per input row: the id, ``n_shingles``, ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (the id is the component's).  Null and empty texts and texts without words
    have no shingles and stay alone.  Rows that repeat an id are one document, linked through any of
    its texts.  A row without an id takes the component of its copies, else null, and is not kept.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(rows.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    nodes = stored(
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("node_id"), F.count("*").alias("copies")),
        "nodes",
    )
    roots = _roots(rows, nodes, width, percent)
    members = nodes.join(roots, F.col("node_id") == F.col("node"), "left").select("set_key", "copies", F.coalesce("root", "node_id").alias("root"))
    # Texts without words all have one key but no group, so they take no part in the join.
    own = sets.select("doc_id", "n_shingles", "set_key")
    grouped = join_groups(own.where("n_shingles > 0"), stored(members, "members"), "set_key", "copies", sets.count(), "left")
    component = F.coalesce("root", "doc_id")
    return grouped.unionByName(own.where("n_shingles = 0"), allowMissingColumns=True).select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )
