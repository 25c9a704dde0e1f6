"""The main text of a web page, by two passes over its blocks.

A page is cut into blocks at block-level tags. The first pass decides the clear
blocks: those inside menus, headers, footers, sidebars, notices, adverts and
comments, and those that are mostly links, are clutter; long enough blocks
with many function words and few links are content. A form, or an element whose
name only mentions clutter among other words, is clutter unless it holds such
content or an article. The second pass gives every
undecided block, mostly short ones, the label of the nearest decided blocks,
content where they disagree at equal distance. Inside an article or main element
the element itself vouches for its text: only blocks decided there count as
neighbours, and without any the text is content. A block of links there, such as a
linked title, is undecided too, and names that have other meanings, like ``side``,
raise no suspicion unless they say nothing else.

Character references are decoded, white space inside a block becomes one space,
and kept blocks are joined by a line feed in page order. Null or empty html, and
pages without content, give an empty string. Unclosed tags are read to the end
of the page; a script or style ends at its own end tag only.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    """the of and to in a is that it was for on are as with be this have from or by not but at which
    der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
    le la les de des et un une du en est que qui dans pour pas sur au par plus il elle ce
    el los las y del que un una por con no se para es al lo como más su sus""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table
    tbody td tfoot th thead title tr ul""".split()
)
#: Elements whose text is never part of an article.
CLUTTER_TAGS = frozenset("nav footer aside menu head title dialog button select svg template noscript iframe object canvas".split())
#: The same, by a word of the class, id, role or aria-label attribute.
_CLUTTER_NAME = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|menu|navbar|nav|navigation|breadcrumbs?|
    footer|masthead|cookies?|consent|notice|popup|modal|alert|newsletter|subscribe|signup|login|comments?|replies|
    disqus|related|recommended|share|sharing|social|widget|complementary|contentinfo)(?![a-z])""",
    re.X | re.I,
)
#: Words beside those that say no more than where or what kind of box it is.
_BOX_NAME = re.compile(
    r"""(?<![a-z])(?:area|bar|block|body|bottom|box|buttons?|container|form|icons?|inner|items?|left|links?|lists?|outer|
    posts?|primary|right|secondary|section|slot|text|title|top|unit|wrap|wrapper)(?![a-z])""",
    re.X | re.I,
)
_LETTER = re.compile(r"[^\W\d_]")
#: Names of clutter that an article's own parts may bear in another sense.
_AMBIGUOUS = re.compile(r"side|related|social|alert|notice|shar(?:e|ing)|menu|banner|modal|widget|recommended|replies", re.I)
#: Tags whose id names the topic of a part of an article, and ids that don't.
_TOPIC_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_READERS_PART = re.compile(r"comments?|replies|disqus", re.I)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|xmp)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)",  # only a quote after = opens a value
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w:.-])(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)", re.I)
MOSTLY_LINKS = 0.5
LONG_BLOCK = 70
FUNCTION_WORD_SHARE = 0.15


class _Suspect:
    """An element that is clutter unless something inside vouches for it."""

    __slots__ = ("parent", "vouched")

    def __init__(self, parent: _Suspect | None):
        self.parent, self.vouched = parent, False


def _vouch(suspect: _Suspect | None) -> None:
    """Clears an element and those around it."""
    while suspect and not suspect.vouched:
        suspect.vouched = True
        suspect = suspect.parent


class _Block:
    __slots__ = ("text", "linked", "clutter", "suspect", "article")

    def __init__(self, clutter: bool, suspect: _Suspect | None, article: int):
        self.text, self.linked, self.clutter, self.suspect, self.article = [], 0, clutter, suspect, article


def _looks_like_clutter(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether the element is clutter for certain, and whether it may be."""
    if tag in CLUTTER_TAGS or (tag == "header" and not in_article):
        return True, False
    if tag in ("body", "html", "article", "main"):
        return False, False
    maybe = tag == "form"
    for attribute, value in _NAMES.findall(attributes):
        value = value.strip("\"'")
        if in_article and tag in _TOPIC_TAGS and attribute.lower() == "id" and not _READERS_PART.fullmatch(value):
            continue
        for name in value.split() if attribute.lower() == "class" else [value]:
            found = _CLUTTER_NAME.findall(name)
            if found and not _LETTER.search(_BOX_NAME.sub("", _CLUTTER_NAME.sub("", name))):
                return True, False
            maybe = maybe or any(not (in_article and _AMBIGUOUS.fullmatch(word)) for word in found)
    return False, maybe


def _blocks(page: str) -> list[_Block]:
    """The page's runs of text between block-level tags."""
    blocks = [_Block(False, None, 0)]
    stack: list[tuple[str, bool, _Suspect | None, int]] = []
    opened: Counter[str] = Counter()
    clutter, suspect, article, articles, links, at = False, None, 0, 0, 0, 0

    def add(text: str) -> None:
        if text:
            blocks[-1].text.append(text)
            blocks[-1].linked += links and len(text)

    for mark in _MARKUP.finditer(page):
        add(page[at : mark.start()])
        at = mark.end()
        tag, closing = (mark[3] or "").lower(), mark[2]
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            links = 0 if closing else 1
        if tag in _VOID_TAGS and tag != "hr":
            continue
        container = tag in BLOCK_TAGS or tag in CLUTTER_TAGS
        if container and not closing and stack and stack[-1][0] in ("p", "li") and (tag == stack[-1][0] or stack[-1][0] == "p"):
            name, clutter, suspect, article = stack.pop()  # a new block ends an open paragraph
            opened[name] -= 1
        if closing:
            name = None
            while opened[tag] and name != tag:
                name, clutter, suspect, article = stack.pop()
                opened[name] -= 1
        elif tag not in ("p", "li", "hr", "option") or _NAMES.search(mark[4]):
            if not mark[4].rstrip().endswith("/"):
                stack.append((tag, clutter, suspect, article))
                opened[tag] += 1
                certain, maybe = _looks_like_clutter(tag, mark[4], article > 0)
                clutter = clutter or certain
                suspect = _Suspect(suspect) if maybe else suspect
                if tag in ("article", "main") and not article:
                    _vouch(suspect)
                    articles += 1
                    article = articles
        if container or blocks[-1].clutter != clutter or blocks[-1].suspect is not suspect:
            links = 0 if container else links
            blocks.append(_Block(clutter, suspect, article))
    add(page[at:])
    return blocks


def _decide(block: _Block, text: str) -> bool | None:
    """First pass: content, clutter or undecided."""
    if block.clutter:
        return False
    if block.linked > MOSTLY_LINKS * sum(map(len, block.text)):
        return None if block.article else False
    if len(text) >= LONG_BLOCK:
        words = text.lower().split()
        if sum(word.strip(".,;:!?") in FUNCTION_WORDS for word in words) >= FUNCTION_WORD_SHARE * len(words):
            return True
    return None


def _inherit(labels: list[bool | None], default: bool) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided ones."""
    far = len(labels) + 1
    before, after, out = (far, default), (far, default), []
    ahead = []
    for label in reversed(labels):
        after = (0, label) if label is not None else (after[0] + 1, after[1])
        ahead.append(after)
    for label, after in zip(labels, reversed(ahead)):
        before = (0, label) if label is not None else (before[0] + 1, before[1])
        nearest = min(before[0], after[0])
        out.append(any(value for distance, value in (before, after) if distance == nearest))
    return out


def page_text(page: str | None) -> str:
    """The main text of one page."""
    found = []
    for block in _blocks(page or ""):
        text = " ".join(html.unescape("".join(block.text)).split())
        if text:
            found.append((block, text, _decide(block, text)))
            if found[-1][2]:
                _vouch(block.suspect)
    for i, (block, text, _) in enumerate(found):
        if block.suspect and not block.suspect.vouched:
            block.clutter = True
            found[i] = (block, text, False)
    keep = [False] * len(found)
    for article in {block.article for block, _, _ in found}:
        own = [i for i, (block, _, _) in enumerate(found) if block.article == article and not (article and block.clutter)]
        for i, label in zip(own, _inherit([found[i][2] for i in own], default=article > 0 or len(found) == len(own))):
            keep[i] = label
    return "\n".join(text for (_, text, _), kept in zip(found, keep) if kept)


def main_text(page: Column) -> Column:
    """The main text of each page of an html column."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py()) for page in pages], pa.string())

    return extract(page)
