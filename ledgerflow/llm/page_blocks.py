"""Leaf text blocks of web pages, and what describes them to a sequence model."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np

_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
#: A quote that nothing closes is an ordinary character. Nothing is tried twice, so that broken pages cost no more than others.
_TAG = re.compile(r"""<!--(?:.*?-->|.*\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "canvas", "math"}
#: Elements that are read as raw characters until their own end tag.
RAW = {"script", "style", "title", "textarea"}
#: Elements that stand within a block of text; all others end the block before them.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "meta", "link", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "input", "source", "track", "param"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element of the first kind ends an open one of the second, up to the nearest scope.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "body", "html"}
#: Words in tags, classes and ids that tell the parts of a page apart.
SIGNS = ("article", "main", "content", "post", "entry", "story", "body", "text", "section", "nav", "menu", "header", "footer",
         "aside", "sidebar", "form", "button", "select", "ad", "ads", "advert", "banner", "sponsor", "promo", "cookie", "consent",
         "notice", "popup", "modal", "newsletter", "subscribe", "comment", "comments", "reply", "discussion", "share", "social",
         "related", "recommended", "breadcrumb", "pagination", "copyright", "legal", "widget", "search", "login", "tags", "toolbar")
TAGS = ("p", "h1", "h2", "h3", "li", "td", "th", "blockquote", "pre", "div", "ul", "ol", "table", "figcaption", "label", "dt", "dd")
_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text of one block, its ancestors with their class and id words, and its share of linked text."""

    text: str
    tag: str
    signs: frozenset[str]
    linked: float


def _signs_of(tag: str, attributes: str) -> frozenset[str]:
    words = {tag}
    for found in _NAMES.findall(attributes):
        words.update(_PARTS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower()))
    return frozenset(words.intersection(SIGNS))


def leaf_blocks(page: str) -> list[Block]:
    """Split a page into blocks of visible text, in page order.

    End tags may be missing; a ``p`` ends where another block starts. Character references
    are decoded, white space inside a block becomes one space, empty blocks are left out. From a
    tag that never ends on, the rest of the page is text.
    """
    blocks: list[Block] = []
    path: list[tuple[str, frozenset[str]]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    links = at = linked = 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                tag, signs = path[-1] if path else ("", frozenset())
                blocks.append(Block(text, tag, signs, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def leave(tags: set[str], scopes: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags``, unless a scope lies within it."""
        if any(opened[t] for t in tags):
            i = next(i for i in range(len(path) - 1, -1, -1) if path[i][0] in tags or path[i][0] in scopes)
            if path[i][0] in tags:
                opened.subtract(tag for tag, _ in path[i:])
                del path[i:]

    size = len(page)
    while at < size:
        start = _START.search(page, at)
        found = start and _TAG.match(page, start.start())
        end = found.start() if found else size
        if end > at:
            parts.append(page[at:end])
            linked += (end - at) * (links > 0)
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if found[1] else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        finish()
        if found[1]:
            leave({name})
            continue
        if name in UNSEEN or name in RAW:
            after = re.compile(rf"</{re.escape(name)}\s*>" + ("|<body" if name == "head" else ""), re.I).search(page, at)
            at = (after.start() if after[0].lower() == "<body" else after.end()) if after else size
            continue
        links = 0
        if path and path[-1][0] == "p":
            leave({"p"})
        if name in CLOSES:
            leave(CLOSES[name], SCOPES)
        if name not in VOID:
            above = path[-1][1] if path else frozenset()
            path.append((name, above | _signs_of(name, found[3])))
            opened[name] += 1
    finish()
    return blocks


FEATURES = 1 + len(SIGNS) + len(TAGS) + 12


def describe(blocks: list[Block]) -> np.ndarray:
    """Features (blocks, FEATURES): ancestors, own tag, length, links, punctuation, place."""
    out = np.zeros((len(blocks), FEATURES))
    out[:, 0] = 1
    for row, block in zip(out, blocks):
        for sign in block.signs:
            row[_SIGN_AT[sign]] = 1
        if block.tag in _TAG_AT:
            row[_TAG_AT[block.tag]] = 1
        words = block.text.count(" ") + 1
        k = 1 + len(SIGNS) + len(TAGS)
        row[k + min(words.bit_length() - 1, 6)] = 1
        row[k + 7] = block.linked
        row[k + 8] = block.text[-1] in ".!?:;\"”»"
        row[k + 9] = "©" in block.text or "|" in block.text
    if len(blocks):
        out[0, -2] = out[-1, -1] = 1
    return out


_SIGN_AT = {s: 1 + i for i, s in enumerate(SIGNS)}
_TAG_AT = {t: 1 + len(SIGNS) + i for i, t in enumerate(TAGS)}
