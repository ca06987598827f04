"""The trie of conversations that begin with the same turns, and what sharing these turns saves.

Every distinct sequence of first turns is a node. Each node is entered and left
once on an Euler tour of the trie: the enter arc leads to the first child, the
exit arc to the next sibling or back to the parent. The tour is a linked list.
Once it is ranked, what lies in a node's subtree is the difference of the
prefix sums at its two arcs, so no subtree is ever gathered.

Sequences are named by 128-bit hashes of their turns. These are sums, so long
conversations and large families of siblings can be cut at any place: each task
takes over what the tasks before it have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import list_ranking
from tallyhouse.llm.components import checkpointed
from tallyhouse.llm.scans import changes, column, sort_in_parts, with_next

WORD = "[^ \\t\\n\\x0B\\f\\r]+"
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# The key above the root; no node has it.
ABOVE = (1, 1)

State = tuple[int | None, int, np.ndarray]  # conversation, its turns so far, the sums of their hashes


def _add_turns(conv: np.ndarray, hashes: np.ndarray, state: State) -> tuple[np.ndarray, np.ndarray, State]:
    """Depth of each turn and the key of all turns up to it, for sorted turns that follow those in ``state``."""
    begin = changes(conv)
    size = np.diff(begin, append=len(conv))
    known = np.zeros(len(begin), np.int64)
    sums = np.zeros((len(begin), 2), np.uint64)
    if conv[0] == state[0]:
        known[0], sums[0] = state[1], state[2]
    depth = np.arange(len(conv)) - np.repeat(begin - known, size) + 1
    terms = hashes * _BASES ** depth.astype(np.uint64)[:, None]
    total = np.cumsum(terms, axis=0, dtype=np.uint64)
    keys = total + np.repeat(sums - total[begin] + terms[begin], size, axis=0)
    return depth, keys, (int(conv[-1]), int(depth[-1]), keys[-1])


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column(batch, "h1"), column(batch, "h2")], 1).view(np.uint64)


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn its depth, the keys of the sequence up to it (k1, k2) and before it (p1, p2), its words, and whether it is the last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = sort_in_parts(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), role, text).alias("h2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words")),
        ["conv_id", "turn", "h1", "h2"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: State = (None, 0, np.zeros(2, np.uint64))
        first = part = None
        for batch in batches:
            if len(batch):
                if first is None:
                    first, part = batch.column("conv_id")[0].as_py(), batch.column("part")[0].as_py()
                _, _, state = _add_turns(column(batch, "conv_id"), _hashes(batch), state)
        if first is not None:
            s1, s2 = state[2].view(np.int64).tolist()
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": state[0], "n": state[1], "s1": s1, "s2": s2}])

    # One row per partition.
    edges = sorted(rows.mapInArrow(sum_up, "part long, first long, last long, n long, s1 long, s2 long").collect())
    known: dict[int, State] = {}
    state: State = (None, 0, np.zeros(2, np.uint64))
    for e in edges:
        known[e.part] = state
        sums = np.array([e.s1, e.s2]).view(np.uint64)
        if e.first == e.last == state[0]:
            state = (e.last, state[1] + e.n, state[2] + sums * _BASES ** np.uint64(state[1]))
        else:
            state = (e.last, e.n, sums)
    following = {e.part: after.first for e, after in zip(edges, edges[1:])}

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch, after in with_next(batches):
            conv, part = column(batch, "conv_id"), batch.column("part")[0].as_py()
            hashes = _hashes(batch)
            depth, keys, state = _add_turns(conv, hashes, state or known[part])
            before = keys - hashes * _BASES ** depth.astype(np.uint64)[:, None]
            coming = after.column("conv_id")[0].as_py() if after else following.get(part)
            last = np.append(conv[1:] != conv[:-1], coming != conv[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depth), *(_as_long(k[:, i]) for k in (keys, before) for i in (0, 1)), batch.column("n_words"), pa.array(last)],
                names=["conv_id", "depth", "k1", "k2", "p1", "p2", "n_words", "last"])

    return rows.mapInArrow(name, "conv_id long, depth long, k1 long, k2 long, p1 long, p2 long, n_words long, last boolean")


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour: per arc (``id``: twice the node's number, one more for the exit) the arc ``after`` it.

    Enter arcs have ``leaf`` 1 if their node has no child; exit arcs have the
    number and the smallest conversation of the node's parent.
    """
    both = nodes.select("k1", "k2", F.lit(0).alias("side"), "conv_id", "node").union(
        nodes.select("p1", "p2", F.lit(1).alias("side"), "conv_id", "node"))
    rows = sort_in_parts(both, ["k1", "k2", "side", "conv_id"])
    names = ["k1", "k2", "side", "conv_id", "node"]

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = parent = None
        for batch in batches:
            if len(batch):
                first = first or batch.slice(0, 1).to_pylist()[0]
                own = np.flatnonzero(column(batch, "side") == 0)
                if len(own):
                    parent = batch.slice(int(own[-1]), 1).to_pylist()[0]
        if first:
            yield pa.RecordBatch.from_pylist([{"part": first["part"], "first": [first[c] for c in names], "parent": parent and [parent[c] for c in names]}])

    edges = sorted(rows.mapInArrow(ends, "part long, first array<long>, parent array<long>").collect())
    above: dict[int, list[int]] = {}
    parent = [*ABOVE, 0, -1, -1]
    for e in edges:
        above[e.part] = parent
        parent = e.parent or parent
    following = {e.part: after.first for e, after in zip(edges, edges[1:])}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = None
        for batch, after in with_next(batches):
            part = batch.column("part")[0].as_py()
            table = np.stack([column(batch, c).astype(np.int64) for c in names], 1)
            coming = [after.column(c)[0].as_py() for c in names] if after else following.get(part, [*ABOVE, 0, -1, -1])
            table = np.concatenate([[parent if parent is not None else above[part]], table, [coming]])
            own = np.maximum.accumulate(np.where(table[:, 2] == 0, np.arange(len(table)), 0))[1:-1]
            row, later, top = table[1:-1], table[2:], table[own]
            entering = row[:, 2] == 0
            more = (later[:, :2] == row[:, :2]).all(1) & (later[:, 2] == 1)
            orphan = (top[:, :2] != row[:, :2]).any(1)
            back = np.where(orphan, -1, 2 * top[:, 4] + 1)
            parent = top[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(2 * row[:, 4] + ~entering), pa.array(np.where(more, 2 * later[:, 4], back)), pa.array((entering & ~more).astype(np.int64)),
                 pa.array(top[:, 4], mask=entering | orphan), pa.array(top[:, 3], mask=entering | orphan)],
                names=["id", "after", "leaf", "parent", "parent_conv_id"])

    return rows.mapInArrow(link, "id long, after long, leaf long, parent long, parent_conv_id long")


def id_digests(ends: DataFrame) -> DataFrame:
    """Per key (k1, k2) the SHA-256 of its conversation ids, in ascending order and joined by commas.

    Ids are written in a row where they are sorted; only these texts are brought together, and hashed one after the other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(b for b in batches if len(b)):
            begin = changes(column(batch, "k1"), column(batch, "k2"))
            ids = batch.column("conv_id").to_pylist()
            texts = [",".join(map(str, ids[i:j])) for i, j in zip(begin.tolist(), [*begin[1:].tolist(), len(ids)], strict=True)]
            at = pa.array(begin)
            yield pa.RecordBatch.from_arrays([batch.column("k1").take(at), batch.column("k2").take(at), batch.column("part").take(at),
                                              pa.array([n] * len(begin), pa.int32()), pa.array(texts)], names=["k1", "k2", "part", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = sha = None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids")), strict=True):
                if (k1, k2) == key:
                    sha.update(b",")
                else:
                    if key:
                        done.append((*key, sha.hexdigest()))
                    key, sha = (k1, k2), hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["k1", "k2", "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_pylist([{"k1": key[0], "k2": key[1], "ends_sha256": sha.hexdigest()}])

    written = sort_in_parts(ends, ["k1", "k2", "conv_id"]).mapInArrow(write, "k1 long, k2 long, part long, n int, ids string")
    return (written.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "part", "n")
            .select("k1", "k2", "ids").mapInArrow(digest, "k1 long, k2 long, ends_sha256 string"))


def build(turns: DataFrame, conversations: DataFrame | None = None, size: int = list_ranking.SIZE) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    * ``conv_id``, ``depth``: the smallest conversation that begins with the node's turns, and their number (0: the root);
    * ``parent_conv_id``: the parent's conv_id, null for the root;
    * ``n_convs``: conversations that begin with these turns; ``n_children``; ``n_leaves``: nodes without children in its subtree;
    * ``saved_tokens``: words that need not be read again if each node of the subtree is read once;
    * ``ends_sha256``: SHA-256 of the ids, ascending and joined by commas, of the conversations that end at the node.

    Turns are taken in order of ``turn`` (null first, ties in a fixed order of
    their contents); a null role or text is empty, a row without conv_id is
    ignored, and a repeated row is a turn of its own. ``conversations``
    (conv_id) may name further ones, which have no turns. Other columns are
    ignored. No conversations at all give no rows.
    """
    named = checkpointed(prefixes(turns))
    ends = named.filter("last").select("conv_id", "k1", "k2")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(0), F.lit(0)))
    ends = checkpointed(ends)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        *(F.lit(v).cast("long").alias(c) for c, v in {"k1": 0, "k2": 0, "p1": ABOVE[0], "p2": ABOVE[1], "depth": 0, "n_words": 0}.items()), "conv_id", "n_convs")
    nodes = named.groupBy("k1", "k2").agg(*(F.min(c).alias(c) for c in ("p1", "p2", "depth", "n_words", "conv_id")), F.count("*").alias("n_convs"))
    nodes = checkpointed(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()))

    arcs = checkpointed(tour(nodes))
    saved = nodes.select((2 * F.col("node")).alias("id"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("b"), "conv_id", "depth")
    leaving = nodes.select((2 * F.col("node") + 1).alias("id"), F.lit(0).cast("long").alias("b"), "conv_id", (-F.col("depth")).alias("depth"))
    elements = arcs.select("id", "after", F.col("leaf").alias("a")).join(saved.union(leaving), "id")
    before = list_ranking.sums_before(elements, ["conv_id", "depth"], size)

    node, sign = F.shiftright("id", 1).alias("node"), F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    none = F.lit(0).cast("long")
    sums = before.select(node, (sign * F.col("before_a")).alias("n_leaves"), (sign * F.col("before_b")).alias("saved_tokens"), none.alias("n_children"))
    sums = (sums.union(arcs.filter("parent is not null").select("parent", none, none, F.lit(1)))
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children"))))
    parents = arcs.filter("id % 2 = 1").select(node, "parent_conv_id")
    return (nodes.join(sums, "node").join(parents, "node").join(id_digests(ends), ["k1", "k2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
