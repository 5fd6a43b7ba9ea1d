"""HTML extraction: the main text of web pages.

A page is read as a tree of block elements.  Gradient-boosted trees judge each node by its
tag and attribute words, the text and links below it, its depth and its siblings.  Decoding
then picks the part of the tree that they like best: one subtree, without the subtrees in it
that are better left out.  Nothing below a part left out comes back, and nothing outside the
subtree is kept.

The judge is trained on some of the pages themselves: their <article> or <main> is text, the
rest is not.  Copies of these pages get menus, adverts, comments and other extras inside the
article, or lose the telling tag or all that surrounds the text, so that the other features
count as well.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import boosting, tokens

#: Pages used for training, at most, and the length up to which a page is used.
TRAINING_PAGES, TRAINING_CHARS = 200, 100_000

_TEXT_TAGS = {"article", "main"}
_EXTRA_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "head", "button", "select", "fieldset"}
_PROSE_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}
_INLINE_TAGS = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when a sibling of the same kind begins.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id and role attributes that tell text from extras.
_TEXT_WORDS = set("article articlebody body content entry main page post story text".split())
_EXTRA_WORDS = set(
    "ad ads advert advertisement advertising alert author banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer form gdpr header hidden login masthead menu modal nav navbar navigation newsletter notice notification paywall popup promo promotion rail recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar warning widget".split()
)

#: A header named after one of these is the headline of the text.
_TEXT_KINDS = {"article", "entry", "post", "story"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|data-part)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Page(NamedTuple):
    """Nodes in page order (a parent comes before its children) and blocks of text with their nodes."""

    parents: list[int]
    tags: list[str]
    signs: list[int]
    parts: list[int]
    links: list[int]
    blocks: list[tuple[int, str]]


def parse(source: str, part: int = 0) -> Page:
    """Read a page.  Unclosed and stray tags are tolerated; scripts, styles and comments are dropped.

    ``part`` says whether text outside marked parts belongs to the main text (in training).
    """
    page = Page([-1], ["#page"], [0], [part], [0], [])
    node, run, in_link, at = 0, [], 0, 0

    def flush() -> None:
        if run:
            raw = "".join(run)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            run.clear()
            if text:
                page.blocks.append((node, text))

    for found in _TOKEN.finditer(source):
        if found.start() > at:
            run.append(source[at : found.start()])
            page.links[node] += in_link * (found.start() - at)
        at = found.end()
        tag = (found[3] or "").lower()
        if tag in _INLINE_TAGS or not tag:
            if tag == "a":
                in_link = int(not found[2])
            continue
        if tag in _EMPTY_TAGS:
            run.append(" ")
            continue
        flush()
        if found[2]:
            above = node
            while above > 0 and page.tags[above] != tag:
                above = page.parents[above]
            if above > 0:
                node = page.parents[above]
            continue
        if page.tags[node] in _SELF_CLOSING.get(tag, ()):
            node = page.parents[node]
        sign, part = 0, page.parts[node]
        for name, *values in _ATTRIBUTE.findall(found[4]) if "=" in found[4] else ():
            value = "".join(values)
            if name.lower() == "data-part":
                part = int(value == "text")
                continue
            words = {w.lower() for w in _WORD.findall(value)}
            if words & _TEXT_KINDS:
                words -= {"header"}
            sign = -1 if words & _EXTRA_WORDS else sign or int(bool(words & _TEXT_WORDS))
        for values, value in zip(page[:5], (node, tag, sign, part, 0), strict=True):
            values.append(value)
        node = len(page.tags) - 1
        if found[4].endswith("/") and tag not in _PROSE_TAGS:
            node = page.parents[node]
    run.append(source[at:])
    flush()
    return page


def describe(page: Page) -> np.ndarray:
    """The features of each node."""
    n = len(page.tags)
    chars, links, size, children = [0] * n, page.links.copy(), [1] * n, [0] * n
    for node, text in page.blocks:
        chars[node] += len(text)
    place, same, depth, extra, inside = [0] * n, {}, [0] * n, [0] * n, [0] * n
    kinds = [2 if t in _TEXT_TAGS else -1 if t in _EXTRA_TAGS else int(t in _PROSE_TAGS) for t in page.tags]
    for node in range(1, n):
        above = page.parents[node]
        place[node], depth[node] = children[above], depth[above] + 1
        children[above] += 1
        same[above, page.tags[node]] = same.get((above, page.tags[node]), 0) + 1
        told = -1 if kinds[node] == -1 or page.signs[node] < 0 else int(kinds[node] == 2 or page.signs[node] > 0)
        extra[node] = extra[above] or int(told < 0)
        inside[node] = told or inside[above]
    for node in range(n - 1, 0, -1):
        above = page.parents[node]
        chars[above] += chars[node]
        links[above] += links[node]
        size[above] += size[node]
    rows = [
        (kinds[v], page.signs[v], extra[v], inside[v], np.log1p(chars[v]), links[v] / (chars[v] + 1), chars[v] / size[v], depth[v], children[p], place[v] / max(children[p], 1), same.get((p, page.tags[v]), 1) / max(children[p], 1))
        for v, p in enumerate([0, *page.parents[1:]])
    ]
    return np.array(rows, float)


def decode(page: Page, odds: np.ndarray) -> str:
    """The text of the best subtree, without those of its parts that are better left out."""
    gain = np.clip(odds, -5, 5).tolist()
    for node in range(len(gain) - 1, 0, -1):
        gain[page.parents[node]] += max(0.0, gain[node])
    top = int(np.argmax(gain))
    if gain[top] <= 0:
        return ""
    kept = [False] * len(gain)
    kept[top] = True
    for node in range(top + 1, len(gain)):
        kept[node] = kept[page.parents[node]] and gain[node] > 0
    return "\n".join(text for node, text in page.blocks if kept[node])


_EXTRAS = (
    '<nav class="menu" data-part="rest"><ul><li><a href="/">{0}</a></li><li><a href="/">{1}</a></li></ul></nav>',
    '<ul class="navigation" data-part="rest"><li><a href="/">{0}</a><li><a href="/">{1}</a></ul>',
    '<div class="ad" data-part="rest">{0}</div>',
    '<div class="sponsored" data-part="rest"><p>{2}</p></div>',
    '<aside data-part="rest"><h3>{0}</h3><p>{2}</p></aside>',
    '<div id="sidebar" data-part="rest"><h3>{0}</h3><p>{2}</p></div>',
    '<div class="cookie-notice" data-part="rest"><p>{1}</p></div>',
    '<form action="/" data-part="rest"><p>{0}</p><div>{1}</div><button>{0}</button></form>',
    '<section class="comments" data-part="rest"><h2>{0}</h2><div><p>{2}</p></div><div><p>{3}</p></div></section>',
    '<div id="comment-7" data-part="rest"><p>{2}</p><p>{3}</p></div>',
    '<header data-part="rest"><h1>{0}</h1><p>{1}</p></header>',
    '<footer data-part="rest"><p>{2}</p></footer>',
)


def _examples(source: str, rng: np.random.Generator) -> list[Page]:
    """A page with its parts marked, and altered copies of it."""
    found = re.search(r"<(article|main)\b(.*)</\1\s*>", source, re.S | re.I)
    texts = [t for _, t in parse(found[0]).blocks] if found else []
    if not texts:
        return []
    before, inner, after = source[: found.start()], found[2].partition(">")[2], source[found.end() :]
    attributes = found[2].partition(">")[0]
    made = [parse(f'{before}<{found[1]} data-part="text"{attributes}>{inner}</{found[1]}>{after}')]
    for tag in ("article", "div", "div class=content", "div"):
        words = [html.escape(texts[i]) for i in rng.integers(0, len(texts), 4)]
        words[:2] = (w[:40] for w in words[:2])
        one, two, three = (_EXTRAS[i].format(*words) for i in rng.integers(0, len(_EXTRAS), 3))
        cuts = [m.start() for m in re.finditer(r"<p\b", inner)] or [len(inner)]
        cut = cuts[rng.integers(len(cuts))]
        made.append(parse(f'{before}{one}<{tag} data-part="text"{attributes}>{inner[:cut]}{two}{inner[cut:]}{three}</{tag.split()[0]}>{after}'))
    bare = [inner, html.escape("\n".join(texts)), f"<html><body>{inner}</body></html>", "".join(f"<p>{html.escape(t)}</p>" for t in texts[-int(rng.integers(1, 4)) :])]
    return made + [parse(text, part=1) for text in bare]


def train(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> boosting.Forest:
    """Fit the judge to at most ``max_pages`` different pages that have an <article> or <main>.

    Takes those with the lowest hash of their text, of up to TRAINING_CHARS characters.  Only
    hashes are compared across tasks; then the chosen pages are fetched.
    """
    usable = pages.where((F.length("html") <= TRAINING_CHARS) & F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("hash"))
    chosen = [r.hash for r in usable.select("hash").distinct().orderBy("hash").limit(max_pages).collect()]
    found = usable.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect() if chosen else []
    sources = [r.html for r in found]
    rng = np.random.default_rng(11)
    parsed = [x for source in sources or [_PLAIN] for x in _examples(source, rng)]
    return boosting.fit(np.concatenate([describe(p) for p in parsed]), np.concatenate([np.array(p.parts, float) for p in parsed]), trees=60, depth=4)


#: Stands for pages where none can be trained on.
_PLAIN = "<html><body><nav><a href='/'>home</a></nav><article><h1>A title</h1><p>Some sentences make a paragraph. It is long enough.</p><p>More of them follow here.</p></article><footer>end</footer></body></html>"


def extract_text(pages: DataFrame, judge: boosting.Forest) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    ``text`` has the blocks of the main text in page order, one a line, with character
    references decoded and white space within a block reduced to single spaces.  Null pages
    and those where nothing looks like text give an empty one.  Repeated rows get a row each;
    other columns are ignored.
    """

    def work(part, texts):
        data, offsets = texts.data.tobytes(), texts.offsets.tolist()
        parsed = [parse(data[a:b].decode("utf-8", "replace")) for a, b in zip(offsets, offsets[1:], strict=False)]
        odds = judge.log_odds(np.concatenate([describe(p) for p in parsed]))
        ends = np.cumsum([len(p.tags) for p in parsed])
        found = [decode(p, x) for p, x in zip(parsed, np.split(odds, ends[:-1]), strict=True)]
        return {"page_id": part["page_id"], "url": part["url"], "text": found, "n_chars": [len(x) for x in found]}

    return tokens.map_texts(pages, "page_id long, url string, text string, n_chars long", work, text="html", page_id=F.col("page_id").cast("long"), url="url")
