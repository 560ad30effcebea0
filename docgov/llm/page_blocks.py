"""Text blocks of a web page with the elements around them.

A small reader for markup as it is found: unclosed elements, stray quotes and pages cut off
anywhere. Block elements divide the text; inline ones don't, and a line break is white space.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

HIDDEN = "script|style|noscript|template|title|svg|iframe|textarea|select|object|canvas|audio|video"
ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
#: Of the hidden elements only an ``svg`` can close itself; names such as ``video-js`` are other elements.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>|<[!?/][^>]*>", re.S | re.I)
OPENING = re.compile("<[a-z/!?]", re.I)
#: A block knows this many of the elements around it, from the innermost; pages are rarely as deep.
NEAREST = 64
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of these kinds ends an open one of its own kind when no list or table lies between.
SIBLINGS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ()}


class Element(NamedTuple):
    """A block element: its tag, the words of its class, id and role, and a label if it has one."""

    tag: str
    names: tuple[str, ...]
    main: bool | None


class Block(NamedTuple):
    text: str
    path: tuple[Element, ...]
    linked: float  # share of the characters inside links


def element(tag: str, attributes: str) -> Element:
    names: list[str] = []
    main = None
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if key.lower() == "data-main":
            main = value == "1"
        else:
            names += [w.lower() for w in NAME.findall(value)]
    return Element(tag, tuple(dict.fromkeys(names)), main)


def blocks(html: str) -> list[Block]:
    """All blocks with text, in page order, white space made single."""
    found: list[Block] = []
    path: list[Element] = []  # all open elements
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, link = 0, False
    known: dict[tuple[str, str], Element] = {}

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, tuple(path[-NEAREST:]), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        opened.subtract(e.tag for e in path[place:])
        del path[place:]

    unfinished = OPENING.search(html, html.rfind(">") + 1)
    html = html[:unfinished.start()] if unfinished else html
    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            text = html[at:token.start()]
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text.strip()) if link else 0
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(token[2])
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                link = not closing
        elif closing:
            flush()
            link = False
            if opened[tag]:
                close(next(i for i in range(len(path) - 1, -1, -1) if path[i].tag == tag))
        else:
            flush()
            link = False
            if path and path[-1].tag == "p":
                close(len(path) - 1)  # a paragraph ends where a block begins
            if tag in SIBLINGS and opened[tag]:
                for i in range(len(path) - 1, -1, -1):
                    if path[i].tag in SIBLINGS[tag]:
                        break
                    if path[i].tag == tag:
                        close(i)
                        break
            if tag not in VOID:
                key = tag, token[4]
                if key not in known:
                    known[key] = element(*key)
                path.append(known[key])
                opened[tag] += 1
    text = html[at:]
    parts.append(unescape(text) if "&" in text else text)
    flush()
    return found
