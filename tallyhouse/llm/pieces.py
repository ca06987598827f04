"""Exact encoding and decoding with sentencepiece vocabularies of the merge type.

Such a vocabulary joins neighbouring symbols, best score first, until nothing
joins. The same tokens are found from left to right: take the longest token
that stands at a position (all matches come from one Aho-Corasick pass), accept
it if merging would have kept it apart from the token before, else try its next
shorter prefix, and step back where none is left. Positions that led nowhere
are marked in a bitfield, so each is tried once and the work grows with the
length of the text. Two tokens stay apart if undoing their merges, latest
first, never shows a pair that would have been joined earlier.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import spaces, words

SPACE = "▁"
# Distinct parts of texts and pairs of tokens that a worker remembers.
REMEMBERED = 400_000
# Bytes of text handled at a time; fewer parts are looked up in larger slices.
SLICE = 1_000_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merge(symbols: list[str], rank: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Join the pair of best rank, leftmost first, until none is in ``rank``; also the last pair joined."""
    symbols, last = list(symbols), None
    while True:
        best = min(((rank[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in rank), default=None)
        if best is None:
            return symbols, last
        i = best[1]
        last = (symbols[i], symbols[i + 1])
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]


class Encoder:
    """Tokens of short texts, equal to those of the sentencepiece library.

    Inside, tokens are numbered in the order of their merges, single
    characters first, so a smaller number means an earlier merge.
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kinds = model.SentencePiece
        spec = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or spec.precompiled_charsmap
                or not spec.add_dummy_prefix or spec.remove_extra_whitespaces or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError(f"{model_file} is not a merge-type vocabulary with byte fallback and unchanged text")
        usual = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]

        # Runs of spaces share one score, the last of all; they are joined after everything else.
        runs = {p for p in usual if len(p) > 1 and not p.strip(SPACE)}
        ranks = {p: score for p, (score, _) in usual.items() if len(p) > 1}
        others = {p: r for p, r in ranks.items() if p not in runs}
        if len(set(others.values())) < len(others) or any(re.search(f"{SPACE}{SPACE}|\n|[A-Za-zÀ-ÿ][.,]", p) for p in others) or (
                runs and others and min(ranks[p] for p in runs) <= max(others.values())):
            raise ValueError(f"{model_file} joins spaces, line feeds, full stops or commas with text before them")
        longest = max(map(len, runs), default=1)
        self.run = [[usual[p][1] for p in merge([SPACE] * n, {p: ranks[p] for p in runs})[0]] for n in range(2 * longest + 1)]
        self.longest_run = longest

        texts = sorted(p for p in usual if len(p) == 1)
        split: list[tuple[str, str] | None] = [None] * len(texts)
        for piece in sorted(others, key=others.get):
            whole, last = merge(list(piece), others)
            if whole == [piece]:  # else merging never makes it
                texts.append(piece)
                split.append(last)
        self.number = {t: n for n, t in enumerate(texts)}
        self.texts = texts
        self.split = [s and (self.number[s[0]], self.number[s[1]]) for s in split]
        self.size = [len(t) for t in texts]
        self.ids = [usual[t][1] for t in texts]
        self.shorter = [next((self.number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.number), -1) for t in texts]
        self.characters = frozenset(t for t in texts if len(t) == 1)
        self.space_id = usual[SPACE][1]
        self.apart: dict[tuple[int, int], bool] = {}
        self.memory = spaces.Memory(REMEMBERED)
        self.known: list[list[int]] = []
        self.matches = ahocorasick.Automaton()
        for n, t in enumerate(texts):
            self.matches.add_word(t, n)
        self.matches.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens leaves the border between them."""
        limit = len(self.texts)
        while True:
            joined = self.number.get(self.texts[left] + self.texts[right])
            if joined is not None and joined < limit:
                return False
            if self.split[left] is None and self.split[right] is None:
                return True
            # Undo the later merge. Of equal merges the one further left came first.
            if left > right:
                limit, left = left, self.split[left][1]
            else:
                limit, right = right + 1, self.split[right][0]

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        longest = [0] * len(text)
        for end, token in self.matches.iter(text):
            longest[end - self.size[token] + 1] = token  # later ends are longer
        apart, size = self.apart, self.size
        failed = bytearray(len(text) // 8 + 1)
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            end = at + size[token]
            if not failed[end >> 3] >> (end & 7) & 1:
                if not tokens:
                    fits = True
                else:
                    pair = (tokens[-1], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(*pair)
                if fits:
                    tokens.append(token)
                    at = end
                    if at < len(text):
                        token = longest[at]
                    continue
            token = self.shorter[token]
            while token < 0:
                failed[at >> 3] |= 1 << (at & 7)
                token = tokens.pop()
                at -= size[token]
                token = self.shorter[token]
        return [self.ids[t] for t in tokens]

    def _join_spaces(self, ids: list[int]) -> list[int]:
        joined: list[int] = []
        for is_space, run in groupby(ids, lambda i: i == self.space_id):
            run = list(run)
            if is_space:
                whole = max(0, len(run) // self.longest_run - 1)
                joined += self.run[self.longest_run] * whole
                run = self.run[len(run) - whole * self.longest_run]
            joined += run
        return joined

    def encode_parts(self, parts: pa.BinaryArray) -> list[list[int]]:
        """Ids of each part; parts met before are looked up."""
        numbers, new, forgot = self.memory.number(parts)
        if forgot:
            self.known = []
        self.known += [self.encode(p.decode()) for p in new]
        return [self.known[n] for n in numbers.tolist()]

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, without the space that the library puts before whole texts."""
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        text = text.replace(" ", SPACE)
        if self.characters.issuperset(text):
            ids = self._known(text)
        else:
            ids = []
            for known, run in groupby(text, self.characters.__contains__):
                run = "".join(run)
                ids += self._known(run) if known else [self.byte_ids[b] for b in run.encode()]
        return self._join_spaces(ids) if SPACE * 2 in text else ids


@lru_cache(maxsize=2)
def encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its token ids (``ids``, array of int), without begin and end tokens.

    Whole texts are encoded, exactly as the sentencepiece library does. A null
    or empty text has no tokens; repeated rows stay; other columns are ignored.
    ``model_file`` must be readable on every executor (by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names there).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_file or default_model())
        for batch in batches:
            for piece in words.chunks(batch, limit=SLICE):
                parts, first = spaces.cut(piece.column("text"))
                found = own.encode_parts(parts)
                empty = np.asarray(piece.column("text").fill_null("").to_numpy(zero_copy_only=False) == "")
                ids, offsets = [], [0]
                for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    if not empty[i]:
                        for part in found[a:b]:
                            ids += part
                    offsets.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def surfaces(model_file: str) -> tuple[pa.BinaryArray, np.ndarray]:
    """The bytes that each id stands for, and whether a text's first piece loses the space it begins with."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i):
            found.append(b"")
        elif model.is_unknown(i):
            found.append(" ⁇ ".encode())
        else:
            found.append(piece.replace(SPACE, " ").encode())
    spaced = [model.id_to_piece(i).startswith(SPACE) for i in range(len(found))]
    return pa.array(found, pa.binary()), np.array(spaced)


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that its ids stand for; null ids give an empty text.

    A space that begins the first piece is dropped, as encoding had added it.
    Bytes that are no UTF-8 become U+FFFD each, as in the sentencepiece library.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, spaced = surfaces(model_file or default_model())
        for batch in batches:
            for piece in words.slices(batch, 4 * batch.column("ids").value_lengths().fill_null(0).to_numpy()):
                ids = piece.column("ids")
                flat = ids.flatten()
                at = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
                found = table.take(flat)
                ends = np.frombuffer(found.buffers()[1], np.int32)[found.offset:found.offset + len(found) + 1]
                data = found.buffers()[2].to_pybytes() if len(found) else b""
                texts = []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    begin, end = (int(ends[a]), int(ends[b])) if a < b else (0, 0)
                    # Begin and end tokens stand for no bytes, so the first piece may come after them.
                    while a < b and ends[a] == ends[a + 1]:
                        a += 1
                    texts.append(readable(data[begin + (a < b and bool(spaced[flat[a].as_py()])):end]))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def readable(data: bytes) -> str:
    """UTF-8 with one U+FFFD for each byte that is part of no character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return "".join("\ufffd" if "\udc80" <= c <= "\udcff" else c for c in data.decode(errors="surrogateescape"))
