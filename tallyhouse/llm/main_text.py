"""The main text of web pages, by a conditional random field over the blocks of the page.

A page is read into its leaf blocks (headings, paragraphs, list items, ...) in
page order. A linear-chain conditional random field labels each as main text or
not, from the tags, classes and ids around it and from its text; the chain
carries what neighbouring blocks say. The weights are trained on labelled
pages and the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tallyhouse.llm import words
from tallyhouse.llm.example_pages import labelled_pages

SILENT = frozenset("script style template noscript title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var br img wbr input font".split())
FEATURES = 1 << 12
EPOCHS = 60
MAIN = "data-main"


class _Blocks(HTMLParser):
    """Collects leaf blocks: text, characters in links, the open elements, and whether one of them is marked as main."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.found: list[tuple[str, int, list[tuple[str, tuple[str, ...], bool]]]] = []
        self.text: list[str] = []
        self.linked = 0
        self.silent = 0

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.found.append((text, self.linked, list(self.open)))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            # A paragraph or list item left open ends where the next block begins.
            while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in INLINE or self.open[-1][0] == tag == "li"):
                self.open.pop()
        names = tuple(n for k, v in attrs if k in ("class", "id", "role") and v for n in re.findall("[a-z]+", v.lower()))
        self.open.append((tag, names, any(k == MAIN for k, _ in attrs)))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.silent -= sum(t in SILENT for t, *_ in self.open[i:])
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if any(tag == "a" for tag, *_ in self.open[-3:]):
                self.linked += len(data)


def _feature(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


_KNOWN: dict[tuple, list[int]] = {}


def _around(path: tuple[tuple[str, tuple[str, ...]], ...]) -> list[int]:
    """Features of the elements around a block; pages of one site share them."""
    found = _KNOWN.get(path)
    if found is None:
        if len(_KNOWN) > 10_000:
            _KNOWN.clear()
        blocks = [tag for tag, _ in path if tag not in INLINE]
        found = [_feature(f"in {tag}") for tag in set(blocks)] + [_feature(f"own {blocks[-1] if blocks else ''}")]
        found += [_feature(f"name {n}") for n in {n for _, names in path for n in names}]
        _KNOWN[path] = found
    return found


def blocks(html: str | None) -> tuple[list[str], list[list[int]], list[bool]]:
    """Texts of a page's leaf blocks in page order, their features, and which lie in an element marked as main."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    texts, features, main = [], [], []
    for text, linked, path in parser.found:
        size = len(text)
        own = _around(tuple((tag, names) for tag, names, _ in path))
        texts.append(text)
        features.append([*own, _feature("any"), _feature(f"length {min(size.bit_length(), 9)}"), _feature(f"links {min(4, 4 * linked // size)}"),
                         _feature(f"end {text[-1] in '.!?:;…'}"), _feature(f"mark {text[0] in '©|·'}")])
        main.append(any(m for *_, m in path))
    return texts, features, main


class ChainField:
    """Two labels (0: rest, 1: main text), a weight per feature and label, and one per pair of neighbouring labels."""

    def __init__(self) -> None:
        self.state = np.zeros((FEATURES, 2))
        self.step = np.zeros((2, 2))

    def label(self, features: list[list[int]]) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi)."""
        if not features:
            return []
        (aa, ab), (ba, bb) = self.step.tolist()
        size = [len(f) for f in features]
        scores = np.add.reduceat(self.state[np.concatenate(features).astype(int)], np.cumsum(size) - size).tolist()
        a, b = scores[0]
        back = []
        for x, y in scores[1:]:
            back.append((a + aa < b + ba, a + ab < b + bb))
            a, b = max(a + aa, b + ba) + x, max(a + ab, b + bb) + y
        labels = [int(a < b)]
        for came in reversed(back):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]

    def fit(self, pages: list[tuple[list[list[int]], list[bool]]], epochs: int = EPOCHS) -> ChainField:
        """Maximise the likelihood of labelled pages by gradient ascent (Adam) with a small penalty on weights."""
        pages = [p for p in pages if p[0]]
        longest = max(len(f) for f, _ in pages)
        real = np.array([[i < len(f) for i in range(longest)] for f, _ in pages])
        truth = np.array([[*map(int, m), *[0] * (longest - len(m))] for _, m in pages])
        which = np.array([(p, i, k) for p, (f, _) in enumerate(pages) for i, own in enumerate(f) for k in own])
        page, at, feature = which.T
        moments = [np.zeros((2, *w.shape)) for w in (self.state, self.step)]
        pairs = real[:, 1:]
        for epoch in range(1, epochs + 1):
            scores = np.zeros((len(pages), longest, 2))
            np.add.at(scores, (page, at), self.state[feature])
            forward, backward = scores.copy(), np.zeros_like(scores)
            for i in range(1, longest):
                forward[:, i] += np.logaddexp.reduce(forward[:, i - 1, :, None] + self.step, axis=1)
            for i in range(longest - 2, -1, -1):
                after = np.logaddexp.reduce(self.step + (scores[:, i + 1] + backward[:, i + 1])[:, None], axis=2)
                backward[:, i] = np.where(real[:, i + 1, None], after, 0)
            last = real.sum(1) - 1
            total = np.logaddexp.reduce(forward[np.arange(len(pages)), last], axis=1)[:, None, None]
            expected = np.exp(forward + backward - total) * real[..., None]
            both = np.exp(forward[:, :-1, :, None] + self.step + (scores + backward)[:, 1:, None] - total[..., None]) * pairs[..., None, None]
            observed = np.eye(2)[truth] * real[..., None]
            slopes = [np.zeros_like(self.state), -both.sum((0, 1))]
            np.add.at(slopes[0], feature, (observed - expected)[page, at])
            np.add.at(slopes[1], (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
            for w, slope, m in zip((self.state, self.step), slopes, moments, strict=True):
                slope = slope / len(pages) - 1e-3 * w
                m[0] += 0.1 * (slope - m[0])
                m[1] += 0.01 * (slope**2 - m[1])
                w += 0.1 * (m[0] / (1 - 0.9**epoch)) / (np.sqrt(m[1] / (1 - 0.99**epoch)) + 1e-8)
        return self


def train(pages: list[str]) -> ChainField:
    """Fit the field on pages whose main parts lie in elements with the attribute ``data-main``."""
    return ChainField().fit([(features, main) for _, features, main in map(blocks, pages)])


def main_text(html: str | None, field: ChainField) -> str:
    texts, features, _ = blocks(html)
    return "\n".join(t for t, keep in zip(texts, field.label(features), strict=True) if keep)


def extract(pages: DataFrame, field: ChainField | None = None, column: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``column`` (added or replaced) instead of the html.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order. A null or empty
    page, and one without main text, gives an empty text. Without ``field``,
    one is trained on the labelled pages of this package.
    """
    field = field or train(labelled_pages())
    rest = pages.drop(column).drop("html")
    result = StructType([*rest.schema.fields]).add(column, StringType())
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "html"):
                texts = pa.array([main_text(h, field) for h in part.column("html").to_pylist()], pa.string())
                columns = [part.column(n) for n in arrow.names[:-1]] + [texts]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], names=arrow.names)

    return pages.select(*rest.columns, "html").mapInArrow(run, result)
