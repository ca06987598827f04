"""Texts cut before spaces, line feeds, full stops and commas, so that tokenizers meet each distinct part only once.

Neither byte-level nor sentencepiece vocabularies hold a token with a space or
a line feed after another character, or a full stop or comma after a letter, so
a text's tokens are those of its parts in a row. Natural text repeats few distinct parts many times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTER = np.zeros(256, bool)
_LETTER[0x21:0x7F] = True
_LETTER[0xC3:0xF5] = True
_LETTER[0xE1:0xE4] = False
_LATIN = np.zeros(256, bool)
_LATIN[0x41:0x5B] = _LATIN[0x61:0x7B] = True


def cut(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """The parts of every text with a space put before it, and where each text's parts begin.

    A part begins at the start of a text, and at each space that follows a
    character which is surely no white space, or line feed between two of them.
    Characters that share their first byte with some white space (U+0080 to
    U+00BF, U+1000 to U+3FFF) don't count, nor does a space at the very end. A
    part also begins at a full stop or comma behind a Latin letter. A null text
    is one space.
    """
    texts = pc.binary_join_element_wise(pa.scalar(b"", pa.binary()), pc.fill_null(texts.cast(pa.binary()), b""), b" ")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]] if len(texts) else np.zeros(0, np.uint8)
    first = (ends - ends[0]).astype(np.int64)
    lead = np.maximum.accumulate(np.where((raw & 0xC0) != 0x80, np.arange(len(raw)), 0))
    begins = np.zeros(len(raw) + 1, bool)
    begins[1:-1] = (raw[1:] == 0x20) & _LETTER[raw[lead[:-1]]]
    begins[1:-2] |= (raw[1:-1] == 0x0A) & _LETTER[raw[lead[:-2]]] & _LETTER[raw[2:]]
    letter = _LATIN[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)  # À to ÿ without × and ÷
    begins[1:-1] |= ((raw[1:] == 0x2E) | (raw[1:] == 0x2C)) & letter[:-1]
    begins[first[1:] - 1] = False
    begins[first] = True
    at = np.flatnonzero(begins)
    parts = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw)])
    return parts, np.searchsorted(at, first)


class Memory:
    """Numbers parts by first appearance, and forgets all of them when there are too many."""

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.known: dict[bytes, int] = {}

    def number(self, parts: pa.BinaryArray) -> tuple[np.ndarray, list[bytes], bool]:
        """A number for each part, the parts not numbered before, and whether old numbers were forgotten."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        forgot = len(self.known) > self.limit
        if forgot:
            self.known = {}
        before = len(self.known)
        numbers = np.array([self.known.setdefault(p, len(self.known)) for p in distinct], np.int64)
        new = [distinct[i] for i in np.flatnonzero(numbers >= before)]
        return numbers[coded.indices.to_numpy()] if len(parts) else np.zeros(0, np.int64), new, forgot
