"""Packing of tokenised documents into training windows of a fixed length.

Documents are tokenised and packed where they lie, in one pass and without a
shuffle. A document's full windows are cut off first. What is left of it is
placed whole by the sum-of-squares rule for online packing: of all open
windows it fits into, and a new one, take the fill level that leaves the sum
of the squared counts of open windows per level smallest. The counts live in
one array with an entry per level, so memory doesn't grow with the input.

The few windows still open at the end of a task are joined and cut anew into
full windows; the last rest is stored in windows whose lengths are powers of
two, which training batches by length and does not pad. So no window needs
padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import words

WINDOW = 1024
SEPARATOR = 0
SPECIAL = {"<|endoftext|>": 50256}
# How the vocabulary's byte-pair encoding splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

Piece = tuple[int, int, np.ndarray, int]  # document, start in it, ids, the document's ids in all


def byte_pair_encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """Ids of a text by a byte-pair vocabulary stored as ranks (``token in base64, rank`` per line).

    The reader of ranks gives up on very long runs of white space. Such texts
    are encoded by the slower library for the same vocabulary, stored beside
    the ranks with the ending ``.json``.
    """
    import base64

    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @lru_cache(maxsize=1)
    def whole_vocabulary() -> Tokenizer:
        return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(whole_vocabulary().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class SumOfSquares:
    """Open windows by fill level, and the rule that places a piece among them."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.counts = np.zeros(window + 1, np.int64)
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Put a piece shorter than the window into the level that keeps the squared counts smallest."""
        size = len(piece[2])
        counts = self.counts
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h]) + 2; a filled window leaves the sum.
        levels = np.flatnonzero(counts[: self.window - size + 1])
        after = levels + size
        change = np.where(after < self.window, 2 * (counts[after] - counts[levels]) + 2, 1 - 2 * counts[levels])
        best = int(change.argmin()) if len(levels) else -1
        if best < 0 or change[best] > 2 * counts[size] + 1:
            content, level = [], 0
        else:
            level = int(levels[best])
            content = self.open[level].pop()
            counts[level] -= 1
        content.append(piece)
        level += size
        if level == self.window:
            self.done.append(content)
        else:
            self.open[level].append(content)
            counts[level] += 1

    def close(self) -> None:
        """Join what is in the open windows and cut it into full windows, then into powers of two."""
        pieces = [piece for level in reversed(self.open) for content in level for piece in content]
        left = sum(len(p[2]) for p in pieces)
        content: list[Piece] = []
        room = 0
        for doc, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                    content = []
                    self.done.append(content)
                cut = min(room, len(ids))
                content.append((doc, start, ids[:cut], total))
                start, ids, room, left = start + cut, ids[cut:], room - cut, left - cut


def pack(docs: DataFrame, ranks_file: str | None = None, window: int = WINDOW, separator: int = SEPARATOR,
         encoder: Callable[[], Callable[[str], np.ndarray]] | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into windows; one row per piece of a document.

    A document is its ids followed by ``separator``; a null text counts as
    empty, so every row gives at least one id, and repeated ids of documents
    are packed as separate documents. ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers; ``sequence_id`` numbers the
    windows (unique, with gaps between tasks) and ``offset`` is the piece's
    place in its window. A window holds ``window`` ids, or fewer when their
    number is a power of two. Other columns are ignored. An empty table gives
    an empty result.

    ``ranks_file`` is the vocabulary, readable on every executor (by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names there);
    ``encoder`` replaces it by any function that makes a text-to-ids function.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder() if encoder else byte_pair_encoder(
            ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        packer = SumOfSquares(window)
        number = TaskContext.get().partitionId() << 40
        end = np.array([separator], np.uint32)

        def filled() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for content in packer.done:
                offset = 0
                for doc, start, ids, total in content:
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                    offset += len(ids)
                number += 1
            packer.done = []
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECES)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

        for batch in batches:
            for part in words.chunks(batch):
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.concatenate([encode(text).astype(np.uint32), end]) if text else end
                    total = len(ids)
                    full = total - total % window
                    packer.done += [[(doc, at, ids[at:at + window], total)] for at in range(0, full, window)]
                    if full < total:
                        packer.add((doc, full, ids[full:], total))
                yield filled()
        packer.close()
        yield filled()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, from_arrow_schema(PIECES))
