from __future__ import annotations

import itertools

import numpy as np
import pytest

from tallyhouse.llm import main_text
from tallyhouse.llm.example_pages import labelled_pages

# An invented page in a layout that the labelled pages don't hold as such.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<header class="top"><a href="/">Home</a> <a href="/x">News</a></header><div class="cookie notice"><p>We use cookies. Fine?</p></div>
<article><h1>Rain &amp; wind</h1><p>It rained   all\n day, said the <i>mayor</i>.<br><p>Caf&eacute;s stayed open &lt;late&gt;.</p>
<div class="ad">Buy umbrellas now!</div><ul><li>Bring a coat.<li>Stay dry.</ul></article>
<section class="comments"><p>First reader comment, quite long and angry about it all.</p></section>
<form><label>Your mail</label></form><footer>&copy; 2020 The Paper</footer></body>"""


@pytest.fixture(scope="module")
def field():
    return main_text.train(labelled_pages())


def test_labels_of_pages_not_seen_in_training(field):
    right = total = 0
    for page in labelled_pages(100, seed=1234):
        _, features, main = main_text.blocks(page)
        right += sum(a == b for a, b in zip(field.label(features), main, strict=True))
        total += len(main)
    assert right > 0.98 * total


def test_article_text_without_the_rest_of_the_page(field):
    expected = "Rain & wind\nIt rained all day, said the mayor.\nCafés stayed open <late>.\nBring a coat.\nStay dry."
    assert main_text.main_text(PAGE, field) == expected


def test_viterbi_finds_the_best_of_all_labellings(field):
    rng = np.random.default_rng(3)
    random = main_text.ChainField()
    random.state, random.step = rng.normal(size=random.state.shape), rng.normal(size=(2, 2)) * 2
    for n in range(1, 8):
        features = [rng.integers(0, main_text.FEATURES, int(rng.integers(1, 4))).tolist() for _ in range(n)]

        def value(labels, features=features):
            return (sum(random.state[f, y].sum() for f, y in zip(features, labels, strict=True))
                    + sum(random.step[a, b] for a, b in itertools.pairwise(labels)))

        assert value(random.label(features)) == pytest.approx(max(map(value, itertools.product((0, 1), repeat=n))))


def test_every_page_gets_a_text(spark, field):
    rows = [(1, "u", PAGE, 5), (2, None, None, 5), (3, "u", "", 5), (3, "u", "<p", 5), (4, "u", "<article><p>" + "Long text. " * 50_000, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = main_text.extract(pages, field).collect()
    assert [r.page_id for r in got] == [1, 2, 3, 3, 4] and got[0].text.startswith("Rain") and got[1].text == ""
    assert len(got[4].text) == 11 * 50_000 - 1
    assert main_text.extract(pages.limit(0), field).collect() == []
