"""Web pages as small trees of slots, and the alignment of two such trees.

A slot stands for all elements with the same path of tags and classes, so a
page with fifty paragraphs has as many slots as one with two, and pages of one
template share a shape.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

BLOCKS = frozenset(
    "html head body div p article section main header footer nav aside ul ol li dl dt dd table thead tbody tfoot tr td "
    "th caption h1 h2 h3 h4 h5 h6 form fieldset figure figcaption blockquote pre address details summary dialog menu "
    "button select label".split())
# A start tag of the first kind ends an open element of the second kind.
CLOSED_BY_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                    "th": ("td", "th"), "body": ("head",)}
NOT_CONTENT_TAGS = frozenset("head nav footer aside form menu dialog button select".split())
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert newsletter subscribe subscription popup modal overlay comment comments reply replies disqus sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer header masthead toolbar social share sharing related recommended "
    "widget login signup search pagination copyright disclaimer".split())
# Words that say how a block is laid out, not what it holds: "ad-slot" is an advert, "notice-period" no notice.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons card container content fixed form frame group icons inner item "
    "items left link links list main message outer panel posts primary right row secondary section slot text thread top "
    "unit wrap wrapper zone".split())
# What is in these is drawn or replaced, not read as text; the second kind holds ordinary markup within a drawing.
EMBEDDED = frozenset(("svg", "object"))
MARKUP_IN_DRAWINGS = frozenset(("foreignobject", "desc", "title"))
# Elements around an icon that make no slot of their own; their ends close an icon left open.
INLINE = frozenset("a abbr b bdi bdo cite code em font i mark q s small span strong sub sup u".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Page:
    """`shape`: one line per slot, its parent's number and its signature; `texts`: (slot, text, in a link) in order."""

    shape: str
    texts: list[tuple[int, str, bool]]


@lru_cache(maxsize=10_000)
def _signature(tag: str, attributes: str) -> str:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split()
    return " ".join([tag, *sorted({"-".join(_WORD.findall(name)) for name in names} - {""})])


def parse(source: str) -> Page:
    """Slots and texts of a page; markup that is never closed ends with its parent."""
    slots: dict[tuple[int, str], int] = {(-1, "page"): 0}
    open_slots, open_tags = [0], ["page"]
    texts: list[tuple[int, str, bool]] = []
    pending: list[str] = []
    in_link = False
    # Open elements from the outermost embedded one inwards; their text is left out.
    embedded: list[str] = []

    def end_text() -> None:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            texts.append((open_slots[-1], text, in_link))

    def add_text(raw: str) -> None:
        if raw and not embedded:
            pending.append(html.unescape(raw) if "&" in raw else raw)

    at = 0
    for mark in _MARKUP.finditer(source):
        add_text(source[at:mark.start()])
        at = mark.end()
        tag = mark["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if embedded or tag in EMBEDDED:
            if _stays_embedded(embedded, tag, bool(mark["end"]), mark["attributes"].endswith("/"), open_tags):
                continue
            embedded.clear()
        signature = _signature(tag, mark["attributes"]) if not mark["end"] else tag
        if tag == "br":
            pending.append(" ")
        elif tag == "a":
            # Only a block that is a link as a whole counts as one; links within text stay part of it.
            if not any(p.strip() for p in pending):
                in_link = not mark["end"]
        if tag not in BLOCKS and tag not in open_tags and (mark["end"] or not is_boilerplate(signature)):
            continue
        end_text()
        if mark["end"]:
            if tag in open_tags:
                cut = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[cut:], open_slots[cut:]
            in_link = False
            continue
        while open_tags[-1] == "p" or open_tags[-1] in CLOSED_BY_ITSELF.get(tag, ()):
            open_tags.pop()
            open_slots.pop()
        open_slots.append(slots.setdefault((open_slots[-1], signature), len(slots)))
        open_tags.append(tag)
    add_text(source[at:])
    end_text()
    return Page("\n".join(f"{parent} {signature}" for parent, signature in slots), texts)


def _stays_embedded(embedded: list[str], tag: str, ends: bool, empty: bool, open_tags: list[str]) -> bool:
    """Follow a tag at or within an embedded element; False if the tag belongs to the page around it.

    An element that is never closed ends with its parent, a drawing also before
    a block, which cannot be part of it.
    """
    if ends:
        if tag in embedded:
            del embedded[len(embedded) - 1 - embedded[::-1].index(tag):]
            return True
        return tag not in open_tags and tag not in INLINE
    if tag in BLOCKS:
        around = [k for k, name in enumerate(embedded) if name in EMBEDDED or name in MARKUP_IN_DRAWINGS]
        while around and embedded[around[-1]] == "svg":
            del embedded[around.pop():]
        if not embedded:
            return False
    if not empty:
        embedded.append(tag)
    return True


def _names_boilerplate(name: str) -> bool:
    """Whether the last word of a name that is not about layout is one for boilerplate: it says what the block is."""
    words = name.split("-")
    while len(words) > 1 and words[-1] in LAYOUT_WORDS:
        words.pop()
    return words[-1] in NOT_CONTENT_NAMES


@lru_cache(maxsize=10_000)
def is_boilerplate(signature: str) -> bool:
    """Whether a slot's own tag or names say that it is not part of an article."""
    tag, *names = signature.split()
    return tag in NOT_CONTENT_TAGS or tag not in ("html", "body", "article", "main") and any(map(_names_boilerplate, names))


def slots_of(shape: str) -> tuple[list[int], list[str]]:
    """Parent number and signature of every slot."""
    lines = [line.split(" ", 1) for line in shape.split("\n")]
    return [int(parent) for parent, _ in lines], [signature for _, signature in lines]


def _children(parents: list[int]) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in parents]
    for slot, parent in enumerate(parents):
        if parent >= 0:
            below[parent].append(slot)
    return below


def align(shape: str, wrapper: str) -> list[int]:
    """For every slot of a shape its partner in another one, or -1, by simple tree matching.

    Two slots can only be partners if their signatures are equal and their
    parents are partners; siblings keep their order.  The alignment has the
    largest number of partners possible.
    """
    if shape == wrapper:
        return list(range(shape.count("\n") + 1))
    (parents, names), (other_parents, other_names) = slots_of(shape), slots_of(wrapper)
    below, other_below = _children(parents), _children(other_parents)
    sizes: dict[tuple[int, int], int] = {}

    def table(a: int, b: int) -> list[list[int]]:
        left, right = below[a], other_below[b]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + sizes.get((x, y), 0))
        return best

    # Children have larger numbers than their parents, so this order finds their sizes first.
    for a in range(len(parents) - 1, -1, -1):
        for b in range(len(other_parents) - 1, -1, -1):
            if names[a] == other_names[b]:
                sizes[a, b] = 1 + table(a, b)[-1][-1]
    partners = [-1] * len(parents)
    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        partners[a] = b
        best, i, j = table(a, b), len(below[a]), len(other_below[b])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((below[a][i], other_below[b][j]))
    return partners
