"""Main text of raw web pages by two passes over their blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from marquee.llm.common_words import ALL_COMMON_WORDS

# Elements that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot "
    "th thead title tr ul".split()
)
# Elements whose text is never part of an article.
SKIPPED_TAGS = frozenset(
    "head title script style noscript template svg button select textarea iframe object form nav footer aside "
    "dialog".split()
)
# Elements that a new block, or a new element of the same list, closes.
OPEN_ENDED = {"p": BLOCK_TAGS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])}
MAIN_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in the class, id or role of an element that holds no article text.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|comments?|disqus|respond|share|social|related|newsletter|subscribe|"
    r"complementary|contentinfo|search)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Names of the part above the content. An article's own header holds its title.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:(?:site|page|top|global)[_-]?header|masthead|topbar)(?=$|[\s_-])|^header$", re.I)
LONG_BLOCK = 200
SHORT_BLOCK = 70
HIGH_STOP_DENSITY = 0.2
MAX_LINK_DENSITY = 0.33
_COMMON = frozenset(ALL_COMMON_WORDS)
_OUTER = re.compile(r"^[\W\d_]+|[\W\d_]+$")


class _Blocks(HTMLParser):
    """Collects ``(text, characters in links, inside main element, inside skipped element)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = 0

    @property
    def state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.linked, *self.state))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.parts.append(" ")
        if self.open and tag in OPEN_ENDED.get(self.open[-1][0], ()):
            self.end_block()
            self.open.pop()
        main, skipped = self.state
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        # A form that opens before any text wraps the whole page.
        wraps = tag == "form" and not self.found and not "".join(self.parts).strip()
        drop = (tag in SKIPPED_TAGS and not wraps) or (not main and (tag == "header" or HEADER_NAMES.search(names))) or (
            tag not in ("html", "body", "article", "main") and bool(SKIPPED_NAMES.search(names))
        ) or any(k == "hidden" for k, _ in attrs)
        if tag in BLOCK_TAGS or drop:
            self.end_block()
        drop = bool(drop)
        if tag not in VOID_TAGS and (drop or (tag in BLOCK_TAGS and tag != "p")):
            self.open.append((tag, main or tag in MAIN_TAGS, skipped or drop))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.end_block()
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data)


def _first_pass(text: str, linked: int, main: bool, skipped: bool) -> bool | None:
    """Whether a block is article text by its own features; None if it can't tell."""
    if skipped:
        return False
    if linked > MAX_LINK_DENSITY * len(text):
        return None if main else False
    if len(text) < SHORT_BLOCK:
        return None
    words = [_OUTER.sub("", w).lower() for w in text.split()]
    if sum(w in _COMMON for w in words) >= HIGH_STOP_DENSITY * len(words):
        return True
    return None if main or len(text) < LONG_BLOCK else False


def _keep_other_languages(blocks: list[tuple[str, int, bool, bool]], labels: list[bool | None]) -> None:
    """Label long blocks with few links as text if the page is in a language whose common words aren't known.

    It is if it has no article element, and such blocks hold more text than
    those recognised by their common words.
    """
    if any(main for _, _, main, _ in blocks):
        return
    other = [
        i
        for i, (text, linked, _, skipped) in enumerate(blocks)
        if not (labels[i] or skipped) and len(text) >= SHORT_BLOCK and linked <= MAX_LINK_DENSITY * len(text)
    ]
    known = sum(len(block[0]) for block, label in zip(blocks, labels) if label)
    if sum(len(blocks[i][0]) for i in other) > known:
        for i in other:
            labels[i] = True


def main_text(html: str) -> str:
    """Article text of one page; blocks are joined by a blank line.

    The first pass labels each block by where it stands, its length, its links
    and its share of common words, which doesn't count on pages in languages
    whose common words aren't known. Blocks it can't decide take the label of the
    nearest decided block in the same part of the page (inside or outside the
    article element), the earlier one if both are as near; with none, blocks
    inside an article element are kept and others dropped.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.found
    labels = [_first_pass(*block) for block in blocks]
    _keep_other_languages(blocks, labels)
    nearest: list[tuple[float, bool | None]] = [(float("inf"), None)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        seen: dict[bool, tuple[int, bool]] = {}
        for i in order:
            main, skipped = blocks[i][2:]
            if labels[i] is not None and not skipped:
                seen[main] = (i, labels[i])
            elif labels[i] is None and main in seen and abs(i - seen[main][0]) < nearest[i][0]:
                nearest[i] = (abs(i - seen[main][0]), seen[main][1])
    kept = []
    for (text, _, main, _), label, (_, inherited) in zip(blocks, labels, nearest):
        if label is None:
            label = main if inherited is None else inherited
        if label:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; null html gives empty text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(html) if html else "" for html in frame.pop("html")]
            yield frame.assign(text=text, n_chars=[len(t) for t in text])

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url string, text string, n_chars bigint"
    return pages.select("page_id", "url", "html").mapInPandas(run, schema)
