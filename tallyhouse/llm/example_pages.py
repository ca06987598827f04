"""Labelled pages to train main-text extraction on: invented texts in common page layouts.

Each page is put together at random from the parts below. ``{w}`` stands for a
few words, ``{s}`` for a sentence and ``{t}`` for a paragraph of invented text.
Main text carries the attribute ``data-main``.
"""

from __future__ import annotations

import numpy as np

PAGES = 240

BEFORE = [
    "<nav><ul><li><a href='/'>{w}</a></li><li><a href='/'>{w}</a></li><li><a href='/'>{w}</a></li></ul></nav>",
    "<header><a href='/'>{w}</a><p>{s}</p></header>",
    "<header class='site-header'><div class='logo'>{w}</div><ul class='menu'><li><a href='/'>{w}</a></li><li><a href='/'>{w}</a></li></ul></header>",
    "<div class='ad'>{s}</div>", "<div class='ad banner'>{s} {s}</div>", "<div id='cookie-notice'><p>{s}</p><button>{w}</button></div>",
    "<div class='notice'>{s}</div>", "<div class='breadcrumbs'><a href='/'>{w}</a> | <a href='/'>{w}</a></div>",
    "<form class='search'><label>{w}</label><input><button>{w}</button></form>",
]
INSIDE = [
    "<div class='ad'>{s}</div>", "<aside class='related'><h3>{w}</h3><ul><li><a href='/'>{s}</a></li></ul></aside>",
    "<div class='share'><a href='/'>{w}</a><a href='/'>{w}</a></div>", "<form class='newsletter'><p>{s}</p><button>{w}</button></form>",
    "<div class='advert sponsored'><p>{s}</p></div>",
]
AFTER = [
    "<footer>&copy; {w} &middot; {s}</footer>", "<footer><p>{s}</p><a href='/'>{w}</a></footer>", "<div id='footer'><p>&copy; {w}. {s}</p></div>",
    "<aside class='sidebar'><h2>{w}</h2><p>{t}</p></aside>", "<div class='sidebar'><h3>{w}</h3><ul><li><a href='/'>{w}</a></li></ul><p>{s}</p></div>",
    "<section class='comments' id='comments'><h2>{w}</h2><div class='comment'><p>{t}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div class='comments'><p>{s}</p><p>{t}</p></div>", "<form id='reply'><label>{w}</label><textarea>{w}</textarea></form>",
    "<div class='related'><h3>{w}</h3><p><a href='/'>{s}</a></p></div>", "<div class='popup modal'><p>{s}</p></div>",
]
MAIN = ["<p data-main>{t}</p>", "<p data-main>{t}</p>", "<p data-main>{s}</p>", "<p data-main>{w}.</p>", "<p data-main><b>{s}<br>", "<h2 data-main>{w}</h2>",
        "<ul><li data-main>{s}</li><li data-main>{w}</li></ul>", "<blockquote data-main>{s}</blockquote>", "<p data-main>{s} <a href='/'>{w}</a> {s}</p>",
        "<pre data-main>{s}</pre>", "<table><tr><td data-main>{w}</td><td data-main>{w}</td></tr></table>"]
AROUND = [("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article class='post'>", "</article></main>"),
          ("<div class='content'>", "</div>"), ("<div id='main'><div class='entry text'>", "</div></div>"), ("<div class='article-body'>", "</div>"),
          ("<div>", "</div>"), ("<section class='story'>", "</section>")]


def labelled_pages(count: int = PAGES, seed: int = 7) -> list[str]:
    """``count`` pages; the same ones for the same seed."""
    rng = np.random.default_rng(seed)
    syllables = "ba re to lin mar es du ko vi sha ne or pel ti gun".split()

    def few() -> str:
        return " ".join("".join(rng.choice(syllables, int(rng.integers(1, 4)))) for _ in range(int(rng.integers(1, 6)))).capitalize()

    def sentence() -> str:
        return " ".join(few().lower() for _ in range(int(rng.integers(2, 5)))).capitalize() + str(rng.choice([".", ".", ".", "!", "?", ""]))

    def fill(part: str) -> str:
        for mark, make in (("{w}", few), ("{s}", sentence), ("{t}", lambda: " ".join(sentence() for _ in range(int(rng.integers(2, 9)))))):
            while mark in part:
                part = part.replace(mark, make(), 1)
        return part

    def some(parts: list[str], most: int) -> list[str]:
        return [parts[i] for i in rng.permutation(len(parts))[: int(rng.integers(0, most + 1))]]

    pages = []
    for _ in range(count):
        begin, end = AROUND[int(rng.integers(len(AROUND)))]
        text = [MAIN[i] for i in rng.integers(0, len(MAIN), int(rng.integers(1, 12)))]
        for part in some(INSIDE, 2):
            text.insert(int(rng.integers(len(text) + 1)), part)
        title = "<h1 data-main>{w}</h1>" if rng.random() < 0.8 else ""
        body = "".join([*some(BEFORE, 4), begin, title, *text, end, *some(AFTER, 4)])
        pages.append(fill(f"<html><head><title>{{w}}</title></head><body>{body}</body></html>"))
    return pages
