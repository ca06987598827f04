"""Removal of passages that stand elsewhere in the corpus: a parse of every text relative to all earlier ones.

As in relative Lempel-Ziv parsing, each document is cut into factors, the
longest stretches that occur in reference text, here all that comes before
them (documents with smaller ids, and the same document further up). Factors
of at least ``window`` words are duplicates and are removed.

Comparing each document with each block of reference text would grow with the
square of the corpus. Here an index is dealt over the cluster by anchors
instead: the anchor of a window is the smallest fingerprint among the shorter
phrases in it, so equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share theirs. A block of the index holds all
windows of its anchors and says for each whether an equal one comes earlier;
that settles every window on its own, across the borders between factors too,
and runs of repeated windows are the factors. Windows repeated within one
chunk of documents are settled before the shuffle, so a passage that a third
of all documents share reaches the index once per chunk.

Windows are compared by fingerprints of 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from tallyhouse.llm import words
from tallyhouse.llm.frames import free_name, shuffle_partitions

WINDOW = 20
# Words of the phrases that anchors are chosen from.
PHRASE = 10
# A run of windows that share an anchor: whose they are, where they begin, how many they are.
RUN = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("tag", "<u2"), ("count", "<u2")])
_LONGEST_RUN = 1 << 15
NO_ID = np.iinfo(np.int64).max


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the runs that start where ``breaks`` is true (it is at the first place)."""
    begin = np.flatnonzero(breaks)
    return begin, np.diff(begin, append=len(breaks))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _tags(got: words.Words) -> np.ndarray:
    """16 bits of each text, which tell texts with one id apart."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(got.hash * np.arange(1, len(got.hash) + 1, dtype=np.uint64))])
    base = got.first[:-1].astype(np.uint64)
    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(got.hash)])
    begin, end = got.first[:-1], got.first[1:]
    return (words.mix(sums[end] - sums[begin] - base * (plain[end] - plain[begin])) >> np.uint64(48)).astype(np.uint16)


def _index_rows(docs: list[int], texts: list[str | None], window: int, phrase: int, buckets: int) -> dict[str, list]:
    """Runs of windows of some documents by bucket of their anchor, and those known to be repeated."""
    order = np.argsort(np.array(docs, np.int64), kind="stable")
    docs = np.array(docs, np.int64)[order]
    texts = [texts[i] for i in order]
    out: dict[str, list] = {"bucket": [], "runs": [], "checks": []}
    got = words.split(texts)
    prints, inside = got.windows(window)
    at = np.flatnonzero(inside)
    if not len(at):
        return out
    prints = prints[at]
    anchors = _smallest(got.windows(phrase)[0], window - phrase + 1)[at]
    owner = np.repeat(np.arange(len(texts)), np.diff(got.first))[at]
    start = at - got.first[owner]
    tags = _tags(got)
    first = np.zeros(len(at), bool)
    first[np.unique(prints, return_index=True)[1]] = True
    # Copies of one document (same id and text) are not earlier than one another.
    if len(np.unique(docs)) < len(docs):
        same = np.zeros(len(docs), bool)
        seen: set[tuple[int, int]] = set()
        for i, key in enumerate(zip(docs.tolist(), tags.tolist(), strict=True)):
            same[i] = key in seen
            seen.add(key)
        keep = ~same[owner]
        at, prints, anchors, owner, start = at[keep], prints[keep], anchors[keep], owner[keep], start[keep]
        first = np.zeros(len(at), bool)
        first[np.unique(prints, return_index=True)[1]] = True

    for known in (False, True):
        own = np.flatnonzero(first != known)
        if not len(own):
            continue
        breaks = (np.diff(at[own], prepend=-2) != 1) | (np.diff(owner[own], prepend=-1) != 0) | (start[own] % _LONGEST_RUN == 0)
        if not known:
            breaks |= np.diff(anchors[own], prepend=np.uint64(0)) != 0
            breaks[0] = True
        begin, count = _runs(breaks)
        head = own[begin]
        runs = np.zeros(len(begin), RUN)
        runs["anchor"], runs["doc"], runs["start"] = anchors[head], docs[owner[head]], start[head]
        runs["tag"], runs["count"] = tags[owner[head]], count
        if known:
            out["bucket"].append(int(runs["anchor"][0] % np.uint64(buckets)))
            out["runs"].append(runs.tobytes())
            out["checks"].append(None)
            continue
        bucket = (runs["anchor"] % np.uint64(buckets)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        runs, bucket = runs[by], bucket[by]
        checks = (prints[own] >> np.uint64(32)).astype("<u4")[_expand(begin[by], count[by])]
        ends = np.concatenate([[0], np.cumsum(count[by])])
        edge, size = _runs(np.diff(bucket, prepend=-1) != 0)
        for a, n in zip(edge.tolist(), size.tolist(), strict=True):
            out["bucket"].append(int(bucket[a]))
            out["runs"].append(runs[a:a + n].tobytes())
            out["checks"].append(checks[ends[a]:ends[a + n]].tobytes())
    return out


def _expand(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for each run in turn."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - count), count)


def _repeated(runs: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """The runs of windows that have an equal window before them, of all runs of some anchors."""
    _, which, often = np.unique(runs["anchor"], return_inverse=True, return_counts=True)
    offset = np.cumsum(runs["count"], dtype=np.int64) - runs["count"]
    shared = np.flatnonzero(often[which] > 1)
    shared = shared[np.lexsort((runs["start"][shared], runs["tag"][shared], runs["doc"][shared]))]
    runs, offset = runs[shared], offset[shared]
    count = runs["count"].astype(np.int64)
    if not len(runs):
        return runs
    key = words.mix(np.repeat(runs["anchor"], count) + words.mix(checks[_expand(offset, count)].astype(np.uint64)))
    text = np.cumsum((np.diff(runs["doc"], prepend=runs["doc"][0]) != 0) | (np.diff(runs["tag"], prepend=runs["tag"][0]) != 0))
    place = np.repeat(text << 32, count) + _expand(runs["start"].astype(np.int64), count)
    _, first, same = np.unique(key, return_index=True, return_inverse=True)
    repeated = place[first][same] != place  # a copy of the document itself is not earlier
    own = np.flatnonzero(repeated)
    if not len(own):
        return runs[:0]
    run = np.repeat(np.arange(len(runs)), count)[own]
    begin, length = _runs((np.diff(own, prepend=-2) != 1) | (np.diff(run, prepend=-1) != 0))
    out = runs[run[begin]]
    out["start"] += (own[begin] - (np.cumsum(count) - count)[run[begin]]).astype(np.uint32)
    out["count"] = length
    return out


def repeated_windows(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat earlier text: doc, tag, start and count of windows in a row."""
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    index = pa.schema([("bucket", pa.int64()), ("runs", pa.binary()), ("checks", pa.binary())])
    found = pa.schema([("doc", pa.int64()), ("tag", pa.int32()), ("start", pa.int64()), ("count", pa.int32())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch):
                ids = [NO_ID if i is None else i for i in part.column("doc_id").to_pylist()]
                rows = _index_rows(ids, part.column("text").to_pylist(), window, phrase, buckets)
                yield pa.RecordBatch.from_pydict(rows, schema=index)

    def table(runs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc": runs["doc"], "tag": runs["tag"].astype(np.int32),
                                           "start": runs["start"].astype(np.int64), "count": runs["count"].astype(np.int32)}, schema=found)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, checks = [], []
        for batch in batches:
            for own, check in zip(batch.column("runs"), batch.column("checks"), strict=True):
                part = np.frombuffer(own.as_py(), RUN)
                if check.is_valid:
                    runs.append(part)
                    checks.append(np.frombuffer(check.as_py(), "<u4"))
                else:
                    yield table(part)
        if runs:
            yield table(_repeated(np.concatenate(runs), np.concatenate(checks)))

    schema = "bucket long, runs binary, checks binary"
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, schema)
            .repartition(shuffle_partitions(docs.sparkSession), "bucket")
            .mapInArrow(settle, "doc long, tag int, start long, count int"))


def _cut(texts: list[str | None], spans: list[list[dict] | None], window: int) -> tuple[list, list[int], list[int]]:
    """Texts without the words that the spans of windows cover; their words before, and how many went."""
    got = words.split(texts)
    counts = np.diff(got.first)
    kept, removed = list(texts), [0] * len(texts)
    tags = _tags(got) if any(spans) else None
    for i, own in enumerate(spans):
        own = [s for s in own or () if s["tag"] == tags[i]]
        if not own:
            continue
        n = int(counts[i])
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, [s["start"] for s in own], 1)
        np.add.at(change, [min(n, s["start"] + s["count"] + window - 1) for s in own], -1)
        gone = np.cumsum(change[:n]) > 0
        removed[i] = int(gone.sum())
        # A word goes with the white space after it.
        begin = np.append(got.start[got.first[i]:got.first[i + 1]], got.offset[i + 1] - 1)
        edge, size = _runs(np.diff(gone.astype(np.int8), prepend=-1) != 0)
        parts = [got.data[got.offset[i]:begin[0]]]
        parts += [got.data[begin[a]:begin[a + m]] for a, m in zip(edge, size, strict=True) if not gone[a]]
        kept[i] = b"".join(parts).decode("utf-8", "surrogatepass")
    return kept, counts.tolist(), removed


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` with every word removed from ``text`` that a repeated window of ``window`` words covers.

    A window is repeated if the same words also start earlier: in a document
    with a smaller ``doc_id``, or further up in the same one. Windows are
    judged on the texts as they come. Words keep the white space after them.

    Returns all rows and columns of ``docs``, with ``n_words`` (words before)
    and ``n_removed`` added or replaced. A null text stays null and has no
    words; texts shorter than a window stay whole. Rows without an id come
    after all others. Rows equal in id and text count as one document and get
    the same result; different texts with one id are ordered among themselves
    by a fingerprint.
    """
    spans = free_name(docs, "spans")
    docs = docs.drop("n_words", "n_removed")
    marks = (repeated_windows(docs, window, phrase).groupBy(F.col("doc").alias(free_name(docs, "doc")))
             .agg(F.collect_list(F.struct("tag", "start", "count")).alias(spans)))
    key = marks.columns[0]
    joined = docs.join(marks, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == marks[key], "left").drop(key)
    result = StructType([*docs.schema.fields]).add("n_words", LongType()).add("n_removed", LongType())
    arrow = to_arrow_schema(result)
    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch):
                kept, counts, removed = _cut(part.column("text").to_pylist(), part.column(spans).to_pylist(), window)
                columns = part.columns[:len(arrow) - 2]
                columns[place] = pa.array(kept, pa.string())
                columns += [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], names=arrow.names)

    return joined.mapInArrow(cut, result)
