"""A forgiving reader of HTML: elements as a tree, text as runs between block boundaries.

Pages need not be well formed. A new block closes an open paragraph, an end
tag closes everything opened since its start tag, and stray end tags are
ignored. What browsers never show (scripts, styles, the head) is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Up to the end of a tag, read once and never again: a quote counts only right after an equals sign, as in browsers.
_REST = r"(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|title|textarea|iframe|svg|annotation-xml|annotation|select)\b{_REST}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_REST})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|([^<]++|<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'][^\s]*)))?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that leave the head open; any other one, or text, begins the body.
_IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: A start tag closes an open element of these, unless the barrier element stands between.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
_CLOSES |= {"td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "tr": ({"tr"}, {"table"})}
_HOLDERS = BLOCKS - {"p"} | {"button"}


@dataclass
class Element:
    """One element; ``names`` are the lower-cased parts of its class, id and role."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str]
    hidden: bool
    chars: int = 0
    linked: int = 0
    marks: int = 0
    texts: int = 0
    children: int = 0
    place: int = 0


@dataclass
class Page:
    """``elements`` in page order (0 is the page itself) and ``runs``: (element, block number, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("#page", -1, 0, frozenset(), False)])
    runs: list[tuple[int, int, str]] = field(default_factory=list)


def _attributes(text: str) -> tuple[frozenset[str], bool]:
    if "=" not in text and "hidden" not in text:
        return frozenset(), False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}
    named = " ".join(values.get(k, "") for k in ("class", "id", "role"))
    style = values.get("style", "").replace(" ", "").lower()
    hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in style
    return frozenset(x.lower() for x in _NAME_PART.findall(named)), hidden


def read_page(source: str) -> Page:
    """The tree and text runs of one page; any string is accepted."""
    page, stack, block, in_head = Page(), [0], 0, False
    elements = page.elements
    links = 0
    open_tags: Counter[str] = Counter()

    def close(at: int) -> None:
        """Leave the open elements from place ``at`` of the stack on."""
        nonlocal links
        left = Counter(elements[i].tag for i in stack[at:])
        open_tags.subtract(left)
        links -= left["a"]
        del stack[at:]

    for m in _TOKEN.finditer(source):
        if m[5] is not None:
            if m[5].isspace() and (in_head or not page.runs):
                continue
            in_head = False
            text = html.unescape(m[5])
            page.runs.append((stack[-1], block, text))
            size = len("".join(text.split()))
            if size:
                own = elements[stack[-1]]
                own.chars += size
                own.texts += 1
                own.linked += size * (links > 0)
                own.marks += sum(text.count(c) for c in ".,;:!?")
            continue
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag == "head":
            in_head = not m[2]
            continue
        if tag not in _IN_HEAD and not m[2]:
            in_head = False
        if tag in BLOCKS or tag == "button":
            block += 1
        elif tag == "br":
            page.runs.append((stack[-1], block, " "))
        if m[2]:
            if open_tags[tag] > 0:
                close(next(at for at in range(len(stack) - 1, 0, -1) if elements[stack[at]].tag == tag))
            continue
        ended, barrier = _CLOSES.get(tag, (set(), set()))
        if tag in BLOCKS:
            ended, barrier = ended | {"p"}, barrier | (_HOLDERS - ended)
        if any(open_tags[name] > 0 for name in ended):
            for at in range(len(stack) - 1, 0, -1):
                name = elements[stack[at]].tag
                if name in ended:
                    close(at)
                    break
                if name in barrier:
                    break
        if tag in VOID:
            continue
        parent = stack[-1]
        names, hidden = _attributes(m[4])
        elements.append(Element(tag, parent, elements[parent].depth + 1, names, hidden, place=elements[parent].children))
        elements[parent].children += 1
        if not m[4].endswith("/"):
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
            links += tag == "a"
    return page
