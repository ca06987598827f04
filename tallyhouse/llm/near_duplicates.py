"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the set of its shingles (five words in a row), each weighted by
how often it stands there times how rare it is in the corpus. Improved
consistent weighted sampling draws shingles so that two documents draw the
same one with a probability equal to their weighted Jaccard similarity.
Documents that agree in a band of draws are candidates, and each link is
verified with the exact weighted Jaccard similarity of the two whole texts.

Rarity is counted over all documents in a table of fixed size, by hashed
shingle, so what tasks and the driver hold does not grow with the corpus.
Exact copies are reduced to one text before any comparison. Each group of
candidates is compared with its most common text, the likely original. Groups
that still fall apart into several classes, such as pages on one template, are
then searched by their rarest shingles: two texts that are similar enough
must share one of those, so no link inside a group is lost, and large groups
are not expanded into all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import words
from tallyhouse.llm.components import checkpointed, components, stored

SHINGLE = 5
SIMILARITY = 0.8
# Two documents at the threshold agree in at least one of 10 bands of 3 draws with probability 0.9992.
BANDS, ROWS = 10, 3
# Entries of the table of document frequencies.
FREQUENCIES = 1 << 18
# Up to so many pairs of ids (16 bytes each) are sent to all tasks, to pick out their texts before these are shuffled.
SENT_PAIRS = 100_000

_DRAWS = np.random.default_rng(977)
_TABLE = 1 << 16
_R = _DRAWS.gamma(2, 1, _TABLE).astype(np.float32)
_LOG_C = np.log(_DRAWS.gamma(2, 1, _TABLE)).astype(np.float32)
_BETA = _DRAWS.random(_TABLE).astype(np.float32)
_TURNS = _DRAWS.integers(1, 2**62, BANDS * ROWS * 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: list[str | None], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order: index of the text, fingerprint, number of times.

    A text of fewer than ``size`` words but at least one is a single shingle.
    """
    got = words.split(texts)
    count = np.diff(got.first)
    prints, inside = got.windows(size)
    owner = np.repeat(np.arange(len(texts)), count)[: len(prints)][inside]
    prints = prints[inside]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [int.from_bytes(hashlib.md5(b" ".join(got.data[got.start[w]:got.end[w]] for w in range(got.first[i], got.first[i + 1])))
                                .digest()[:8], "little") for i in short]
        owner = np.concatenate([owner, short])
        prints = np.concatenate([prints, np.array(whole, np.uint64)])
    order = np.argsort(prints)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, prints = owner[order], prints[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (prints[1:] != prints[:-1])
    begin = np.flatnonzero(new)
    return owner[begin], prints[begin], np.diff(begin, append=len(owner))


def _entry(prints: np.ndarray) -> np.ndarray:
    return (prints & np.uint64(FREQUENCIES - 1)).astype(np.int64)


def rarity(docs: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """Inverse document frequency by hashed shingle, over all of ``docs``: a table of fixed size."""
    part = FREQUENCIES // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FREQUENCIES, np.int64), 0
        for batch in batches:
            for piece in words.chunks(batch):
                owner, prints, _ = shingles(piece.column("text").to_pylist(), size)
                total += np.bincount(_entry(prints), minlength=FREQUENCIES)
                n += len(np.unique(owner))
        yield pa.RecordBatch.from_pydict({"part": np.arange(65), "counts": [
            *(total[i:i + part].astype("<i8").tobytes() for i in range(0, FREQUENCIES, part)), np.array([n], "<i8").tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int64()),
                                          "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "part long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    found = {r.part: np.frombuffer(r.counts, "<i8") for r in rows}
    if not found:
        return np.ones(FREQUENCIES, np.float32)
    n = int(found.pop(64)[0])
    counts = np.concatenate([found[i] for i in range(64)])
    return damped((1 + n) / (1 + counts))


def damped(inverse: np.ndarray) -> np.ndarray:
    """Weights from 1 (in every document) to 2, so that rare edits do not outweigh what two texts share."""
    return (1 + np.log(np.maximum(inverse, 1)) / np.log(FREQUENCIES)).astype(np.float32)


def weight(often: np.ndarray, idf: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """TF-IDF weights; repeats count by their logarithm, so that one repeated line does not make texts equal."""
    return (1 + np.log(often)).astype(np.float32) * idf[_entry(prints)]


def draw(owner: np.ndarray, prints: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """Consistent weighted samples: for each text that has shingles, ``draws`` of their fingerprints (32 bits)."""
    begin = np.flatnonzero(np.diff(owner, prepend=-1))
    log_w = np.log(weights).astype(np.float32)
    own = words.mix(prints) & np.uint64(0xFFFFFFFF)
    out = np.empty((len(begin), draws), np.uint64)
    for k in range(draws):
        at = ((prints * _TURNS[k]) >> np.uint64(48)).astype(np.int64)
        r = _R[at]
        beta = _BETA[at]
        # ln a = ln c - r * (floor(ln w / r + beta) - beta + 1); the smallest a is drawn. Shifted to be
        # positive, a float sorts like its bits, so one integer holds it and whose it is.
        log_a = _LOG_C[at] - r * (np.floor(log_w / r + beta) - beta + 1)
        key = (np.maximum(log_a + np.float32(128), np.float32(0)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | own
        out[:, k] = np.minimum.reduceat(key, begin) & np.uint64(0xFFFFFFFF) if len(begin) else 0
    return out


def signatures(docs: DataFrame, idf: np.ndarray, size: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document a digest of its text and one key per band (none for texts without words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.chunks(batch):
                texts = piece.column("text").to_pylist()
                owner, prints, often = shingles(texts, size)
                drawn = draw(owner, prints, weight(often, idf, prints), bands * rows).reshape(-1, bands, rows)
                keys = np.zeros(drawn.shape[:2], np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
                for r in range(rows):
                    keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, r])
                own: list = [None] * len(texts)
                for i, k in zip(np.unique(owner).tolist(), keys.view(np.int64).tolist(), strict=True):
                    own[i] = k
                seen = np.bincount(owner, prints_seen(idf, prints), len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                digests = [hashlib.md5(t.encode("utf-8", "surrogatepass")).digest() if k else None
                           for t, k in zip(texts, own, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(digests, pa.binary()), pa.array(own, pa.list_(pa.int64())), pa.array(seen)],
                    names=["doc_id", "digest", "bands", "common"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, digest binary, bands array<long>, common double")


def prints_seen(idf: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """How common each shingle is; the mean over a text is highest for the original that copies were made from."""
    return 2 - idf[_entry(prints)].astype(np.float64)


def rare_shingles(bodies: DataFrame, idf: np.ndarray, similarity: float = SIMILARITY, size: int = SHINGLE) -> DataFrame:
    """Per text of ``bodies`` (doc_id, text) the rarest shingles that any text similar to it must partly share.

    Shingles are ordered from rare to common among ``bodies``. If two texts
    reach ``similarity``, the first shingle that both have lies within the
    first ``1 - similarity`` of the heavier text's weight, and, in the lighter
    one, already within ``(1 - similarity) / (1 + similarity)``; the latter
    shingles are marked ``early``. ``mass`` is the text's whole weight, and
    ``rest`` the weight from this shingle on.
    """
    order = rarity(bodies, size)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.chunks(batch):
                owner, prints, often = shingles(piece.column("text").to_pylist(), size)
                by_rarity = np.lexsort((prints, -order[_entry(prints)], owner))
                owner, prints = owner[by_rarity], prints[by_rarity]
                weights = weight(often[by_rarity], idf, prints).astype(np.float64)
                mass = np.bincount(owner, weights, len(piece))
                before = np.cumsum(weights) - weights - (np.cumsum(mass) - mass)[owner]
                share = before / mass[owner] - 1e-6
                keep = share <= 1 - similarity
                yield pa.RecordBatch.from_pydict({
                    "key": prints[keep].view(np.int64), "id": piece.column("doc_id").take(pa.array(owner[keep])),
                    "mass": mass[owner[keep]], "rest": (mass[owner] - before)[keep], "early": pa.array(share[keep] <= (1 - similarity) / (1 + similarity))})

    return bodies.select("doc_id", "text").mapInArrow(pick, "key long, id long, mass double, rest double, early boolean")


def similar(pairs: DataFrame, idf: np.ndarray, similarity: float = SIMILARITY, size: int = SHINGLE) -> DataFrame:
    """Of ``pairs`` (a, b, text_a, text_b) those whose weighted Jaccard similarity is at least ``similarity``."""
    def profiles(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        found = []
        for piece in words.chunks(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})):
            owner, prints, often = shingles(piece.column("text").to_pylist(), size)
            weights = weight(often, idf, prints).astype(np.float64)
            ends = np.searchsorted(owner, np.arange(len(piece) + 1))
            found += [(prints[i:j], weights[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
        return found

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.chunks(batch, "text_a"):
                # One pivot comes with many texts: it is profiled once.
                pivots = list(dict.fromkeys(piece.column("text_b").to_pylist()))
                known = {t: p for t, p in zip(pivots, profiles(pivots), strict=True)}
                keep = []
                for (x, u), other in zip(profiles(piece.column("text_a").to_pylist()), piece.column("text_b").to_pylist(), strict=True):
                    y, v = known[other]
                    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                    shared = np.minimum(u[i], v[j]).sum()
                    keep.append(bool(shared >= similarity * (u.sum() + v.sum() - shared)) and len(x) > 0)
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _classed(members: DataFrame, found: DataFrame) -> DataFrame:
    return members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _split(members: DataFrame, found: DataFrame) -> DataFrame:
    """The keys whose members (key, id) are not all of one class yet."""
    return (_classed(members, found).groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .filter("low < high").select("key"))


def _link_by_rare_shingles(rare: DataFrame, links: DataFrame, found: DataFrame, compare: Callable[[DataFrame], DataFrame],
                           similarity: float) -> DataFrame:
    """Classes (id, component) after all texts that share a rare shingle, and are of different classes, were compared.

    Each round compares the texts of a shingle with some of those that have
    it early: at most 8 at first, and 64 times as many by each further round.
    So rounds stay few, and most groups are of one class before many are needed.
    """
    rare = stored(rare)
    rare = stored(rare.join(_split(rare, found), "key"))
    # From the first shingle that two texts share, they cannot share more than what is left of either.
    most = F.least("rest", "rest_b")
    waiting = rare.filter("early").select("key", "id", "mass", "rest")
    compared = None
    slots = 8
    while True:
        waiting = stored(waiting.join(_split(rare, found), "key"))
        slot = F.pmod(F.xxhash64("id", F.lit(slots)), F.lit(slots))
        pivots = stored(waiting.groupBy("key", slot.alias("slot")).agg(F.max(F.struct("id", "mass", "rest")).alias("pivot"))
                              .select("key", F.col("pivot.id").alias("b"), F.col("pivot.mass").alias("mass_b"), F.col("pivot.rest").alias("rest_b")))
        if pivots.isEmpty():
            return found
        own = found.select(F.col("id").alias("b"), F.col("component").alias("component_b"))
        pairs = (_classed(rare, found).join(pivots.join(own, "b", "left"), "key")
                 .filter(F.col("component") != F.coalesce("component_b", "b"))
                 .filter((F.col("mass") >= F.col("mass_b") * (1 - 1e-6)) & (most * (1 + similarity) >= (F.col("mass") + F.col("mass_b")) * (similarity - 1e-6)))
                 .select(F.col("id").alias("a"), "b").distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs)
        compared = pairs if compared is None else compared.union(pairs)
        if not pairs.isEmpty():
            new = compare(pairs)
            if not new.isEmpty():
                links = links.union(new)
                found = stored(components(links))
        waiting = waiting.join(pivots.select("key", F.col("b").alias("id")), ["key", "id"], "left_anti")
        slots *= 64


def classes(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its class: the smallest id among the texts linked to it.

    Two texts are linked if they are equal, or if their weighted Jaccard
    similarity is at least ``similarity``; classes are what links connect.
    Texts without words (null, empty, white space) form no links: each is its
    own class. Rows without an id get a null class unless their text links
    them to one that has an id. Other columns are ignored.
    """
    idf = rarity(docs, size)
    signed = checkpointed(signatures(docs, idf, size))
    texts = (signed.filter("digest is not null and doc_id is not null").groupBy("digest")
             .agg(F.min(F.struct("doc_id", "common", "bands")).alias("one")).select("digest", "one.*"))
    texts = checkpointed(texts)
    banded = texts.select(F.col("doc_id").alias("id"), "common", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").count().filter("count > 1").select("key")
    members = stored(banded.join(shared, "key"))
    # An id may stand for several texts in dirty tables; the text whose digest was kept is meant.
    named = members.select(F.col("id").alias("doc_id")).distinct().join(texts.select("doc_id", "digest"), "doc_id")
    bodies = checkpointed(
        docs.select(F.col("doc_id").cast("long"), "text").join(named, "doc_id")
        .filter(F.unhex(F.md5(F.col("text").cast("binary"))) == F.col("digest"))
        .groupBy("doc_id").agg(F.min("text").alias("text")))

    def compare(pairs: DataFrame) -> DataFrame:
        own = bodies
        if pairs.count() <= SENT_PAIRS:
            own = bodies.join(F.broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "doc_id", "left_semi")
        both = (pairs.join(own.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(own.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(similar(both, idf, similarity, size))

    pivot = members.groupBy("key").agg(F.max(F.struct("common", -F.col("id"))).alias("top")).select("key", (-F.col("top.col2")).alias("b"))
    links = compare(stored(members.join(pivot, "key").filter("id <> b").select(F.col("id").alias("a"), "b").distinct()))
    found = stored(components(links))
    apart = members.join(_split(members, found), "key").select(F.col("id").alias("doc_id")).distinct()
    rare = rare_shingles(checkpointed(bodies.join(apart, "doc_id")), idf, similarity, size)
    found = _link_by_rare_shingles(rare, links, found, compare, similarity)

    of_text = texts.join(found, texts["doc_id"] == found["id"], "left").select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    return signed.join(of_text, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows whose class has a document with a smaller id. Rows that share an id stay or go together."""
    found = classes(docs, similarity)
    return docs.join(found.filter("class_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
