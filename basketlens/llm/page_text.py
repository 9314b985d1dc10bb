"""Main text of web pages: boosted trees judge each element, and one consistent choice is made for the whole tree.

An element is described by how much text its subtree holds and how dense it
is, by the words in its class, id and role, by its depth, and by how it
compares with its siblings. No page comes with labels, so the trees learn
from layouts that this module assembles from parts known to be article or
not. Element probabilities are then decoded together: once an element is
dropped, nothing inside it can be kept.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.boosting import Trees, fit_trees
from basketlens.llm.html_tree import Element, Page, read_page

#: Parts of names that pages give to what surrounds an article.
AROUND = set(
    "ad ads advert advertisement adverts alert banner bar bottom breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer disqus feedback follow footer form gdpr header login masthead "
    "menu meta modal more nav navbar navigation newsletter notice notification overlay pager pagination paywall popup privacy "
    "promo promoted promotion recommended related reply replies respond responses search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar top trending widget".split()
)
#: Parts of names that pages give to the article.
WITHIN = set("article articlebody body content copy entry main maintext page post prose section story text".split())
#: Parts of names that say nothing about what an element holds.
_NEUTRAL = set("area block box container inner item left list outer right row wide wrap wrapper".split())
_AROUND_TAGS = set("nav footer aside form header button menu dialog fieldset label input".split())
_WITHIN_TAGS = {"article", "main"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
_TRAINING_PAGES = 400
_START = re.compile(r'(<[a-z][^>]*?)(?: data-part="(.)")?(?=>)')
WIDTH = 18


def _named_around(element: Element) -> bool:
    """Whether every telling part of its name is such: a cookie notice is, a top story or a search history is not."""
    telling = element.names - _NEUTRAL
    return bool(telling) and telling <= AROUND


def element_features(page: Page) -> np.ndarray:
    """One row of ``WIDTH`` numbers for each element of the page."""
    elements = page.elements
    n = len(elements)
    sums = np.array([[e.chars, e.linked, e.marks, e.texts, 1] for e in elements], float)
    parent = np.array([e.parent for e in elements])
    for i in range(n - 1, 0, -1):  # parents stand before their children
        sums[parent[i]] += sums[i]
    chars, linked, marks, texts_, size = sums.T
    whole = max(chars[0], 1.0)
    rows = np.zeros((n, WIDTH))
    around_above, within_above = np.zeros(n), np.zeros(n)
    for i, e in enumerate(elements):
        up = e.parent
        around = _named_around(e) + 2 * (e.tag in _AROUND_TAGS)
        within = bool(e.names & WITHIN) + 2 * (e.tag in _WITHIN_TAGS)
        if up >= 0:
            around_above[i] = max(around_above[up], elements[up].tag in _AROUND_TAGS or _named_around(elements[up]))
            within_above[i] = max(within_above[up], elements[up].tag in _WITHIN_TAGS)
        rows[i, :9] = (
            around, within, around_above[i], within_above[i], e.hidden, e.depth, e.tag in ("p", "pre", "blockquote"),
            e.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), e.tag in ("ul", "ol", "li", "dl", "table", "tr", "td"),
        )
    filled = np.maximum(chars, 1)
    above = np.maximum(parent, 0)
    rows[:, 9] = np.log1p(chars)
    rows[:, 10] = linked / filled
    rows[:, 11] = marks / filled
    rows[:, 12] = np.log1p(chars / size)
    rows[:, 13] = np.log1p(chars / np.maximum(texts_, 1))
    rows[:, 14] = chars / whole
    rows[:, 15] = chars / np.maximum(chars[above], 1)
    rows[:, 16] = [e.place / max(elements[max(e.parent, 0)].children - 1, 1) for e in elements]
    rows[:, 17] = np.log1p([elements[max(e.parent, 0)].children for e in elements])
    return rows


def choose_elements(page: Page, chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements to keep in which nothing is kept inside a dropped element.

    Inline elements without a name, and elements without text, follow their parent.
    """
    elements = page.elements
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    plain = np.array([e.tag in _INLINE and not _named_around(e) and not e.hidden for e in elements])
    plain[0] = True
    keep, drop = np.where(plain, 0.0, np.log(chance)), np.where(plain, 0.0, np.log(1 - chance))
    wins = np.ones(len(elements), bool)
    for i in range(len(elements) - 1, 0, -1):
        up = elements[i].parent
        wins[i] = plain[i] or keep[i] >= drop[i]
        keep[up] += max(keep[i], drop[i]) if not plain[i] else keep[i]
        drop[up] += drop[i]
    for i in range(1, len(elements)):
        wins[i] &= wins[elements[i].parent]
    return wins


def kept_text(page: Page, kept: np.ndarray) -> str:
    """Blocks of the kept elements in page order, white space inside a block as one space."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.runs:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(x for x in joined if x)


def _layout(rng: random.Random) -> str:
    """A page put together from parts; ``data-part`` says what is article (1) and what is not (0)."""

    def words(low: int, high: int, end: str = "") -> str:
        found = ["".join(rng.choices("aeinorstlu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + "," if rng.random() < 0.08 else w for w in found) + end

    def named(tag: str, names: list[str], inner: str, part: int) -> str:
        name = rng.choice(names)
        kind = rng.choice(["class", "class", "id"])
        attribute = f' {kind}="{name}{rng.choice(["", "-box", " wide", "-1"])}"' if name else ""
        return f'<{tag}{attribute} data-part="{part}">{inner}</{tag}>'

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def prose() -> str:
        return " ".join(words(3, 18, ".") for _ in range(rng.choice([1, 1, 2, 3, 6, 12])))

    def box(names: list[str]) -> str:
        inner = rng.choice([words(2, 14, "."), f"<p>{prose()}</p>", links(rng.randint(2, 6)), f"<h3>{words(1, 4)}</h3><p>{words(4, 30, '.')}</p>"])
        return named(rng.choice(["div", "div", "section", "aside", "p"]), names, inner, 0)

    def bare_menu() -> str:
        rows = "".join(f'<div><a href="#">{words(1, 3)}</a></div>' for _ in range(rng.randint(3, 9)))
        return f'<div data-part="0">{rows}</div>'

    paragraphs = "".join(
        rng.choice([f"<p>{prose()}</p>"] * 6 + [f"<h2>{words(1, 7)}</h2>", f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>",
                   f"<blockquote>{prose()}</blockquote>", f'<p>{words(3, 9)} <a href="#">{words(1, 3)}</a> {prose()}</p>',
                   f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", box(["ad", "advert", "promo", "related", "newsletter", "share"])])
        for _ in range(rng.choice([0, 1, 2, 5, 9, 16]))
    )
    article = f"<h1>{words(2, 9)}</h1>" * (rng.random() < 0.9) + paragraphs
    if rng.random() < 0.2:
        article = f'<header data-part="1"><h1>{words(2, 9)}</h1></header>{paragraphs}'
    comments = named("section", ["comments", "reader-comments", "disqus", "responses"], "".join(
        named("div", ["comment", "reply", ""], f"<p>{prose()}</p>", 0) for _ in range(rng.randint(1, 5))), 0) if rng.random() < 0.35 else ""
    inside = rng.random() < 0.4
    tag, names = rng.choice([("article", [""]), ("article", ["post", ""]), ("main", [""]), ("div", ["content", "entry-content", "post-body", "story", "article-text"])])
    parts = [named(tag, names, article + comments * inside, 1), comments * (not inside)]
    before = [
        f'<nav data-part="0">{links(rng.randint(2, 9))}</nav>', named("div", ["menu", "navbar", "breadcrumb", "top-nav"], links(rng.randint(2, 9)), 0),
        bare_menu(),
        f'<header data-part="0">{rng.choice([f"<h1>{words(1, 4)}</h1>", f"<p>{words(2, 8)}</p>"])}{links(3) * (rng.random() < 0.5)}</header>',
        box(["cookie-notice", "banner", "notice", "alert", "consent"]), box(["ad", "ads", "advert", "sponsored"]),
    ]
    after = [
        f'<footer data-part="0">&copy; {words(1, 6)} {words(2, 20, ".")}</footer>', named("div", ["footer", "copyright"], words(3, 20, "."), 0),
        f'<aside data-part="0">{rng.choice([links(5), f"<h3>{words(1, 3)}</h3><p>{prose()}</p>"])}</aside>', box(["sidebar", "related", "widget", "social", "newsletter"]),
        f'<form data-part="0"><label>{words(1, 4)}</label><p>{words(2, 9)}</p><button>{words(1, 2)}</button></form>',
    ]
    body = "".join(x for x in before if rng.random() < 0.5) + "".join(parts) + "".join(x for x in after if rng.random() < 0.5)
    return f"<html><body>{f'<div>{body}</div>' if rng.random() < 0.3 else body}</body></html>"


def fit_page_model(pages: int = _TRAINING_PAGES, seed: int = 7) -> Trees:
    """Trees for the chance that an element belongs to the article, from ``pages`` assembled layouts."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        source = _layout(rng)
        parts: list[str] = []

        def noted(found, parts=parts):
            parts.append(found[2] or "")
            return found[1]

        # The answers are read off and removed before the page is parsed.
        plain = _START.sub(noted, source)
        page = read_page(plain)
        truth = [1] * len(page.elements)
        for i, (element, part) in enumerate(zip(page.elements[1:], parts, strict=True), 1):
            truth[i] = 0 if truth[element.parent] == 0 else int(part or truth[element.parent])
        rows.append(element_features(page))
        labels.append(truth)
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float), n_trees=50, depth=5)


def extract_page_text(pages: DataFrame, model: Trees) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each page; ``pages`` needs ``page_id``, ``url`` and ``html``.

    A null, empty or text-free page has an empty text. Other columns are not read.
    """
    slim = pages.select("page_id", "url", "html")
    shared = slim.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                trees = [read_page(source or "") for source in batch.column("html").to_pylist()]
                features = [element_features(t) for t in trees]
                chance = np.split(shared.value.predict(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                found = [kept_text(t, choose_elements(t, c)) for t, c in zip(trees, chance, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    kinds = ", ".join(f"{c} {slim.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return slim.mapInArrow(extract, f"{kinds}, text string, n_chars long")
