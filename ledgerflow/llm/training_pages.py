"""Labelled web pages in many layouts, for training the block labeller.

The pages are made up: their words are random letters, so a model can learn only from
structure, names of elements, links, lengths and punctuation. Each part is written with
its label, 1 for the article and 0 for everything else.
"""

from __future__ import annotations

import random

#: Wrappers of articles, and of the parts around and inside them that are not article text.
ARTICLE = ("<article>", "<main>", '<div class="post-content">', '<div id="content">', '<div class="entry">', "<div>",
           '<section class="story">', '<div class="article-body">', '<div id="main" class="text">', "<article><section>")
CLUTTER = ('<aside>', '<div class="sidebar">', '<div class="ad">', '<div class="advert banner">', '<div class="cookie-notice">',
           '<div id="consent">', '<section class="comments">', '<div id="comments" class="discussion">', '<div class="related">',
           '<div class="promo">', '<div class="newsletter">', '<div class="share social">', '<div class="widget">',
           '<aside class="recommended">', '<div class="notice popup">', '<div class="sponsor">', "<footer>",
           '<div id="footer" class="copyright legal">', "<header>", '<div class="header toolbar">', '<div class="modal">',
           '<ol class="comment reply">', '<div class="ads">', '<div class="comment">', '<div class="menu">', '<div id="nav">')
Part = tuple[str, int | None]


def _sentence(rng: random.Random, least: int = 4, most: int = 30) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwéäñ", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice(("." if least > 1 else "", ".", "!", "?", ""))


def _end(opened: str) -> str:
    return "".join(f"</{t.split()[0].strip('<>')}>" for t in reversed(opened.replace("><", ">|<").split("|")))


def _links(rng: random.Random) -> list[Part]:
    opened = rng.choice(("<nav>", '<div class="menu">', '<ul class="nav">', '<div class="breadcrumb">', '<nav class="pagination">', "<header><nav>"))
    items: list[Part] = []
    for _ in range(rng.randint(2, 8)):
        items += [("<li><a href='/x'>", None), (_sentence(rng, 1, 3), 0), ("</a></li>", None)]
    return [(opened, None), ("<ul>", None), *items, ("</ul>", None), (_end(opened), None)]


def _clutter(rng: random.Random) -> list[Part]:
    kind = rng.random()
    if kind < 0.25:
        return _links(rng)
    if kind < 0.35:
        return [("<form class='search'><label>", None), (_sentence(rng, 1, 4), 0), ("</label><p>", None), (_sentence(rng), 0),
                ("</p><button>", None), (_sentence(rng, 1, 2), 0), ("</button></form>", None)]
    opened = rng.choice(CLUTTER)
    inside: list[Part] = [(_sentence(rng, 1, 40), 0)] if rng.random() < 0.4 else []
    for _ in range(rng.randint(0 if inside else 1, 4)):
        tag = rng.choice(("p", "p", "h3", "li", "div"))
        inside += [(f"<{tag}>", None), (_sentence(rng, 2, 60), 0), (f"</{tag}>", None)]
    return [(opened, None), *inside, (_end(opened), None)]


def _article(rng: random.Random) -> list[Part]:
    opened = rng.choice(ARTICLE)
    parts: list[Part] = [(opened, None)]
    if rng.random() < 0.8:
        parts += [("<h1>", None), (_sentence(rng, 1, 12), 1), ("</h1>", None)]
    for _ in range(rng.randint(1, 14)):
        tag = rng.choice(("p",) * 12 + ("h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption"))
        length = rng.choice(((1, 3), (3, 12), (10, 50), (40, 120)))
        parts += [(f"<{tag}>", None), (_sentence(rng, *length), 1), ("" if tag == "p" and rng.random() < 0.3 else f"</{tag}>", None)]
        if rng.random() < 0.06:
            parts += _clutter(rng)
    return [*parts, (_end(opened), None)]


def labelled_page(rng: random.Random) -> list[Part]:
    """One page as parts: markup (label None) and block texts with their labels."""
    before = [p for _ in range(rng.randint(0, 4)) for p in _clutter(rng)]
    after = [p for _ in range(rng.randint(0, 4)) for p in _clutter(rng)]
    return [("<html><body>", None), *before, *_article(rng), *after, ("</body></html>", None)]
