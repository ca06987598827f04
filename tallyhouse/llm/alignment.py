"""Which tokens of two vocabularies cover the same bytes, and which pairs of them the corpus agrees on.

A text is encoded with a byte-level vocabulary (A) and a sentencepiece one (B).
Where tokens of both end at the same byte, the text is cut into groups; tokens
in one group are linked. The character spans that the libraries report give
the ends of most tokens. Tokens whose span is not as wide as their own bytes,
parts of a character or single bytes, get their ends from the decoded bytes.

Only distinct parts of texts are encoded, and each text's groups are put
together from those of its parts. Links are counted over all documents; each
document is then scored by how common its links are. Pairs that make up a large
share of all rows are few by arithmetic and are broadcast; the others are
joined by a shuffle in which no pair is frequent.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import pieces, spaces, words
from tallyhouse.workspace import new_run_dir

# Distinct parts of texts that a worker remembers.
REMEMBERED = 600_000
# At most this many pairs are broadcast: those on at least this share of all rows.
FREQUENT = 1 << 17

LEAD = " a"

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: long, times: int>>"


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def exact_ends(begin: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where tokens end, from the spans of the characters they touch and the number of their own bytes, all in bytes.

    A span as wide as the token's bytes is exact. Other tokens end as many
    bytes after the last exact end as the tokens since then have.
    """
    sums = np.cumsum(size)
    exact = end - begin == size
    last = np.maximum.accumulate(np.where(exact, np.arange(len(size)), -1))
    known = np.where(last >= 0, end[last] - sums[last], 0)
    return sums + known


class Aligner:
    """Both vocabularies, and the groups that their tokens form."""

    def __init__(self, byte_model: str, piece_model: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_model)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        values = byte_values()
        size = self.a.get_vocab_size()
        self.bytes_a = pa.array([bytes(values[c] for c in t) if set(t := self.a.id_to_token(i) or "") <= values.keys() else t.encode()
                                 for i in range(size)], pa.binary())
        self.bytes_b = pieces.surfaces(piece_model)[0]
        self.size_a = pc.binary_length(self.bytes_a).to_numpy().astype(np.int64)
        self.size_b = pc.binary_length(self.bytes_b).to_numpy().astype(np.int64)
        self.memory = spaces.Memory(REMEMBERED)
        self.known: list = []
        self.digits = pa.array([str(i) for i in range(max(size, len(self.bytes_b)))])

    def align_parts(self, parts: pa.BinaryArray) -> list:
        """``align`` for each part; parts met before are looked up."""
        numbers, new, forgot = self.memory.number(parts)
        if forgot:
            self.known = []
        self.known += self.align(new)
        return [self.known[n] for n in numbers.tolist()]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends in bytes by A and by B of a text that begins with a space; None if their bytes aren't those of the text."""
        raw = np.frombuffer(text.encode(), np.uint8)
        at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        got = self.a.encode(text, add_special_tokens=False)
        ids_a = np.array(got.ids, np.int64)
        spans = np.array(got.offsets, np.int64).reshape(-1, 2)
        # B puts the first space before the text itself, and counts the bytes behind it.
        found = self.b.encode(text[1:], return_type="proto").pieces
        ids_b = np.fromiter((p.id for p in found), np.int64, len(found))
        end = np.fromiter((p.end for p in found), np.int64, len(found)) + 1
        begin = np.concatenate([[0], end[:-1]])
        for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)):
            taken = table.take(pa.array(ids))
            if not len(ids) or taken.buffers()[2].to_pybytes() != raw.tobytes():
                return None
        return (ids_a, exact_ends(at[spans[:, 0]], at[spans[:, 1]], self.size_a[ids_a]),
                ids_b, exact_ends(begin, end, self.size_b[ids_b]))

    def led_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """``tokens`` of a part of a text, encoded behind ``LEAD``."""
        got = self.tokens(LEAD + text)
        if got is None:
            return None
        ids_a, ends_a, ids_b, ends_b = got
        a, b = ends_a > len(LEAD), ends_b > len(LEAD)
        return ids_a[a], ends_a[a] - len(LEAD), ids_b[b], ends_b[b] - len(LEAD)

    def align(self, parts: list[bytes]) -> list[tuple[int, int, int, int, str, np.ndarray] | None]:
        """For each part: tokens by A and B, groups, links, the groups as text, and every link's pair of ids; None as in ``tokens``.

        Parts from a space or line feed to a letter, a digit or an ASCII sign are encoded in a row, the others one by one. Each
        such text is led by ``LEAD``, which no token joins with what follows, as parts needn't begin with a space.
        """
        texts = [p.decode() for p in parts]
        joint = [i for i, t in enumerate(texts) if t[0] in " \n" and ("!" <= t[-1] <= "~" or t[-1].isalnum()) and pieces.SPACE not in t]
        order, runs = [], []
        got = self.led_tokens("".join(texts[i] for i in joint)) if joint else None
        if got:
            order, runs = list(joint), [(got, sum(len(parts[i]) for i in joint))]
        out: list = [None] * len(parts)
        for i in sorted(set(range(len(parts))) - set(order)):
            got = self.led_tokens(texts[i])
            if got:
                order.append(i)
                runs.append((got, len(parts[i])))
        if not order:
            return out
        shift = np.cumsum([0, *(size for _, size in runs)])
        ids_a, ends_a, ids_b, ends_b = (np.concatenate([g[k] + (s if k % 2 else 0) for (g, _), s in zip(runs, shift[:-1], strict=True)]) for k in range(4))
        common = np.intersect1d(ends_a, ends_b)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))

        def joined(values: pa.Array, sizes: np.ndarray, sign: str) -> pa.Array:
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            return pc.binary_join(pa.ListArray.from_arrays(offsets, values), sign)

        last = np.searchsorted(common, np.cumsum([len(parts[i]) for i in order]), side="right")
        groups = np.diff(last, prepend=0)
        text = joined(pc.binary_join_element_wise(joined(self.digits.take(pa.array(ids_a)), in_a, ","),
                                                  joined(self.digits.take(pa.array(ids_b)), in_b, ","), "|"), groups, ";").to_pylist()
        # Every token of A meets all tokens of B in its group.
        meets = in_b[group_a]
        first_b = np.cumsum(in_b) - in_b
        place = np.arange(meets.sum()) - np.repeat(np.cumsum(meets) - meets, meets)
        pairs = (np.repeat(ids_a, meets) << 32) | ids_b[np.repeat(first_b[group_a], meets) + place]
        begin = np.concatenate([[0], last[:-1]])
        totals = [np.concatenate([[0], np.cumsum(x)]) for x in (in_a, in_b, in_a * in_b)]
        n_a, n_b, n_links = ((t[last] - t[begin]).tolist() for t in totals)
        cuts = totals[2][last].tolist()
        for k, i in enumerate(order):
            out[i] = (n_a[k], n_b[k], int(groups[k]), n_links[k], text[k], pairs[cuts[k] - n_links[k]:cuts[k]])
        return out


@lru_cache(maxsize=2)
def aligner(byte_model: str, piece_model: str) -> Aligner:
    return Aligner(byte_model, piece_model)


def align(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its groups of tokens that cover the same bytes.

    A encodes a space and the text, B the text alone, as it adds that space.
    ``groups`` lists the ids in order, like ``a1,a2|b1;a3|b2,b3``; ``links``
    holds each linked pair of ids once (A's times 2**32 plus B's) with how
    often it is linked. Null and empty texts, and texts whose bytes are not
    those of their tokens, have no tokens. ``row`` is unique; repeated rows
    stay, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_model or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), piece_model or pieces.default_model())
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for piece in words.chunks(batch, limit=pieces.SLICE):
                parts, first = spaces.cut(piece.column("text"))
                known = own.align_parts(parts)
                empty = pc.equal(pc.fill_null(piece.column("text"), ""), "").to_pylist()
                columns: list[list] = [[] for _ in range(5)]
                links, offsets = [], [0]
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    found = known[a:b]
                    if empty[i] or any(f is None for f in found):
                        found = []
                    *sizes, texts, pairs = zip(*found) if found else [()] * 6
                    for column, values in zip(columns, sizes):
                        column.append(sum(values))
                    columns[4].append(";".join(texts))
                    if found:
                        links.append(np.unique(np.concatenate(pairs), return_counts=True))
                    offsets.append(offsets[-1] + (len(links[-1][0]) if found else 0))
                pair = np.concatenate([p for p, _ in links]) if links else np.zeros(0, np.int64)
                times = np.concatenate([t for _, t in links]) if links else np.zeros(0, np.int64)
                pairs = pa.StructArray.from_arrays([pa.array(pair, pa.int64()), pa.array(times, pa.int32())], names=["pair", "times"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(piece))), piece.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
                    pa.array(columns[4], pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                row += len(piece)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per pair of ids in how many rows of ``aligned`` it is linked (``held``), and whether no other pair of its A id has more (``best``)."""
    held = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    # One row per id of vocabulary A.
    most = held.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("held").alias("most"))
    return (held.join(F.broadcast(most), F.shiftright(held["pair"], 32) == most["a"])
            .select("pair", "held", (F.col("held") == F.col("most")).alias("best")))


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` without ``links`` and ``row``, with ``n_best``, its links that are the most common of their A id, and ``count_sum``.

    ``count_sum`` adds up, over a row's links, in how many rows each is found.
    Alignments are written once to the cluster's shared folder, as they are
    read twice and cost more than the rest.
    """
    spark = aligned.sparkSession
    folder = new_run_dir(spark, "alignment")
    aligned.write.parquet(f"{folder}/rows")
    aligned = spark.read.parquet(f"{folder}/rows")
    link_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.agg(F.sum("held")).first()[0] or 0
    often = F.col("held") * frequent >= total  # so at most ``frequent`` pairs
    links = aligned.select("row", F.inline("links"))
    common = F.broadcast(counts.filter(often))
    found = links.join(common, "pair").union(
        links.join(common.select("pair"), "pair", "left_anti").join(counts.filter(~often), "pair"))
    sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("held")).alias("count_sum"))
    return (aligned.drop("links").join(sums, "row", "left").drop("row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}))
