"""The main text of web pages, by rules on blocks of text.

A page is cut into blocks (paragraphs, headings, list items). What stands in
menus, forms, adverts and the like is dropped by its markup. A first pass
decides the other blocks by length, link density and density of stop words;
short ones stay open. In a second pass these take the label of their nearest
decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read

# Frequent function words of the languages met most on the web.
STOP_WORDS = frozenset(
    """
    the of and to in is that it for was on are as with be at by this have from or an not
    de la que el en y los del se las por un con una su para es al lo como no
    le les des et est du une dans qui pas sur au par pour ce il ne plus avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch
    di che per non sono della il o os da em um não mais uma het een van op te dat
    """.split()
)
# Elements without readable text, dropped with all they hold.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|canvas|title|textarea|select|audio|video"
APART = frozenset("nav aside form menu dialog button".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Each pattern has the same groups: hidden element, slash, name, attributes.
HEAD = re.compile(r"<head\b[^>]*>.*?</head\s*>|(?!)()()()()", re.S | re.I)
HEAD_END = re.compile(r"</head\s*>", re.I)
SPECIAL = rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
TAG = re.compile(SPECIAL + r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
# A tag whose quotes are left open ends at the next bracket.
LOOSE = re.compile(SPECIAL + r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|sidebar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|"
    r"recommendations|comments?|commentlist|disqus|respond|replies|widget|toolbar|pagination|pager|search|complementary|contentinfo|alert)(?:$|[\s_-])",
    re.I,
)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# In an article, words that may also name a part of it count only alone or before what marks a list or box.
DOUBTFUL = re.compile(
    r"(?:^|[\s_-])(?:notice|alert|related|recommended|recommendations|search|social|sharing|share|sponsor(?:ed)?|promo(?:tion)?|widget|respond|replies|popup|subscription|consent)"
    r"(?=[_-](?!(?:articles?|box|buttons?|content|form|icons?|items?|links?|list|news|posts?|reading|section|stories|topics?|widget)\b))",
    re.I,
)
SHORT, LONG = 70, 200
GOOD, OPEN, BAD = 1, 0, -1


def set_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's markup says that it is no main text."""
    if name in APART or name == "footer" or name == "header" and not in_article:
        return True
    if not attributes or name in ("body", "html", "article", "main"):
        return False
    words = " ".join("".join(m) for m in NAMED.findall(attributes))
    if in_article:
        words = DOUBTFUL.sub(" ", words)
    return bool(BOILERPLATE.search(words) or not in_article and re.search(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", words) or UNSEEN.search(attributes))


def markup(html: str) -> Iterator[re.Match]:
    """Tags, comments and hidden elements in page order, in one pass forward however broken the page is."""
    heads = [m.start() for m in HEAD_END.finditer(html)]
    last_head, last_bracket = heads[-1] if heads else -1, html.rfind(">")
    pattern, at = TAG, html.find("<")
    while at >= 0:
        if at > last_bracket and not html.startswith("<!--", at):
            return
        found = at < last_head and HEAD.match(html, at) or pattern.match(html, at)
        if not found and pattern is TAG and html[at + 1 : at + 2].isalpha():
            # Its quotes run on to the page's end; that is found out once.
            pattern = LOOSE
            found = pattern.match(html, at)
        if found:
            yield found
        at = html.find("<", found.end() if found else at + 1)


def wrappers(tokens: list[re.Match], size: int) -> set[int]:
    """Numbers of the tags whose elements hold the page's main text, whatever their markup says.

    That is most of the text in articles or, on a page without any, in
    paragraphs, with little of it before. Comments below a text are no wrapper.
    """
    names = [(t[3] or "").lower() for t in tokens]
    articles = [n in ("article", "main") and t[2] != "/" for n, t in zip(names, tokens)]
    marked = any(articles)
    before, opened, stacks, spans = [0], [0], {}, []
    depth, paragraph = 0, False
    for i, (token, name) in enumerate(zip(tokens, names)):
        closing = token[2] == "/"
        if name in ("article", "main"):
            depth = max(0, depth + (-1 if closing else 1))
        if name in BLOCKS:
            paragraph = name == "p" and not closing
        if closing and stacks.get(name):
            spans.append((stacks[name].pop(), i))
        elif name and not closing and name not in VOID:
            stacks.setdefault(name, []).append(i)
        after = tokens[i + 1].start() if i + 1 < len(tokens) else size
        before.append(before[-1] + (after - token.end()) * (depth > 0 if marked else paragraph))
        opened.append(opened[-1] + articles[i])
    whole = before[-1]
    return {a for a, b in spans if before[b] - before[a] > whole / 2 and before[a] < whole / 10 and (not marked or opened[b] > opened[a])}


def blocks(html: str) -> Iterator[tuple[str, int, bool]]:
    """(text, characters in links, whether in an article) of each block that markup does not set apart."""
    parts: list[str] = []
    linked = at = 0
    link = False
    articles = 0
    apart, depth = "", 0  # the element being skipped, and how many of its name are open
    closes = html.lower()
    tokens = list(markup(html))
    last_close: dict[str, int] = {}
    kept = None
    for i, token in enumerate(tokens):
        if not apart and token.start() > at:
            parts.append(html[at : token.start()])
            linked += link * len(parts[-1])
        at = token.end()
        name = (token[3] or "").lower()
        closing = token[2] == "/"
        if apart:
            if name == apart:
                depth += -1 if closing else 1
                apart = apart if depth else ""
            continue
        if name == "a":
            link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            if text := " ".join(unescape("".join(parts)).split()):
                yield text, linked, articles > 0
            parts, linked, link = [], 0, False
            if name in ("article", "main"):
                articles = max(0, articles + (-1 if closing else 1))
        if name and not closing and name not in VOID and set_apart(name, token[4], articles > 0):
            # An element that is never closed would hide the rest of the page.
            if name not in last_close:
                last_close[name] = closes.rfind(f"</{name}")
            if last_close[name] >= at:
                kept = wrappers(tokens, len(html)) if kept is None else kept
                if i not in kept:
                    apart, depth = name, 1
    if not apart and at < len(html):
        parts.append(html[at:])
    if text := " ".join(unescape("".join(parts)).split()):
        yield text, linked, articles > 0


def label(text: str, linked: int, in_article: bool) -> int:
    """First pass: good, bad or open, by link density, length and stop words. Markup that names an article counts for it."""
    words = text.lower().split()
    density = sum(w in STOP_WORDS for w in words) / len(words)
    if linked > len(text) * (0.6 if in_article else 0.3):
        # A sentence of an article may be one link; a menu's entries are short or no sentences.
        return GOOD if in_article and len(text) >= SHORT and density >= 0.2 else BAD
    if in_article and len(text) >= SHORT:
        return GOOD
    if len(text) < SHORT:
        return OPEN
    if density >= 0.2 or len(text) >= LONG and density >= 0.08:
        return GOOD
    return OPEN if density >= 0.08 or len(text) >= LONG else BAD


def main_text(html: str | None) -> str:
    """The page's main text: its good blocks in page order, each on a line of its own."""
    found = list(blocks(html or ""))
    labels = [label(*b) for b in found]
    # Distance to, and label of, the nearest decided block on each side; beyond the page's
    # ends everything is bad (but on a page without any decided block), beyond an article's good.
    sides = []
    ends = BAD if any(labels) else GOOD
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        near, step, inside = ends, 0, False
        side = {}
        for i in order:
            if found[i][2] != inside:
                near, step, inside = (GOOD if found[i][2] else near), 0, found[i][2]
            step += 1
            if labels[i]:
                near, step = labels[i], 0
            side[i] = (step, near)
        sides.append(side)
    kept = []
    for i, (text, _, _) in enumerate(found):
        before, after = sides[0][i], sides[1][i]
        nearest = before[1] if before[0] < after[0] else after[1] if after[0] < before[0] else max(before[1], after[1])
        if (labels[i] or nearest) == GOOD:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; the text is empty where a page has none, or no html."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read(spark, folder, "pages"))
