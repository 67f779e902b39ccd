"""The main text of a web page: article text without menus, adverts, notices, forms and comments.

The page is read once as a stream of parser events. Text between block tags forms
a line. Lines dense in text and poor in tags mark the content; their ratio is
smoothed over neighbouring lines, and the regions of the page whose lines reach
the threshold are kept whole, so that a short paragraph between long ones stays.
An article is one region with its tables and sections.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text, wherever they stand.
UNWANTED = frozenset(
    "script style noscript template head title nav footer aside form button select option textarea iframe object svg "
    "canvas audio video dialog menu".split())
UNWANTED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words that, as an element's class or id, mark what surrounds an article.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside widget nav navbar "
    "navigation menu breadcrumb breadcrumbs footer cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended comment comments discussion disqus respond reply "
    "replies pagination pager toolbar masthead topbar".split())
#: Words that say no more than that an element is some part of the page.
PARTS_OF_PAGES = frozenset("site page top bottom left right box block bar area slot unit wrapper container inner list item section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose ids are often made from the heading or the text within.
NAMED_AFTER_CONTENT = frozenset("p section li dt dd figure table".split())
REGIONS = frozenset("article main section div body td".split())
#: Elements whose text belongs together, whatever stands between its paragraphs.
ARTICLES = frozenset(("article", "main"))
NAME = re.compile(r"[^\W\d_]+")


def is_unwanted_name(name: str) -> bool:
    """Whether a class or id names a surrounding, as "ad-slot" or "cookie_notice2" do, but neither "cookie-recipes" nor "with-sidebar"."""
    words = set(NAME.findall(name.lower())) - PARTS_OF_PAGES
    return bool(words) and words <= UNWANTED_NAMES


@dataclass
class Line:
    """Text between two block tags, the tags seen in it, and the region it stands in."""

    region: int
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


class Lines(HTMLParser):
    """Collects the lines of a page outside unwanted elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []
        self.unwanted = 0
        self.regions = 0
        self.around_cell: dict[int, int] = {}
        self.links = 0
        self.lines = [Line(0)]

    def region(self) -> int:
        return self.open[-1][2] if self.open else 0

    def next_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(self.region()))
        else:
            self.lines[-1].region = self.region()

    def is_unwanted(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in UNWANTED or (attributes.get("role") or "").strip().lower() in UNWANTED_ROLES:
            return True
        if tag == "header":
            return not any(name in ("article", "main") for name, _, _ in self.open)
        if tag in ("html", "body", "article", "main") or tag in HEADINGS or "hidden" in attributes:
            return "hidden" in attributes
        names = (attributes.get("class") or "").split()
        if tag not in NAMED_AFTER_CONTENT:
            names.append(attributes.get("id") or "")
        return any(map(is_unwanted_name, names))

    def handle_starttag(self, tag: str, attrs) -> None:
        self.lines[-1].tags += 1
        if tag in BLOCKS:
            self.close_open("p")
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.close_open(tag)
        if tag not in VOID:
            unwanted = self.is_unwanted(tag, dict(attrs))
            region = self.region()
            if tag in ARTICLES or tag in REGIONS and not any(name in ARTICLES for name, _, _ in self.open):
                self.regions += 1
                if tag == "td":
                    self.around_cell[self.regions] = region
                region = self.regions
            self.open.append((tag, unwanted, region))
            self.unwanted += unwanted
            self.links += tag == "a"
        if tag in BLOCKS:
            self.next_line()
        elif tag == "br" and not self.unwanted:
            self.lines[-1].parts.append(" ")

    def close_open(self, tag: str) -> None:
        """End an open item or paragraph, as a new item of its kind or a new block does, unless a container stands between them."""
        for name, _, _ in reversed(self.open):
            if name == tag:
                self.leave(tag)
                return
            if name in BLOCKS:
                return

    def leave(self, tag: str) -> None:
        while self.open:
            name, unwanted, _ = self.open.pop()
            self.unwanted -= unwanted
            self.links -= name == "a"
            if name == tag:
                return

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if any(name == tag for name, _, _ in self.open):
            self.leave(tag)
        if tag in BLOCKS:
            self.next_line()

    def join_cells(self, filled: set[int]) -> None:
        """Cells of a table amid text belong to the region around it; those of a table that lays out the page stay apart."""
        for line in self.lines:
            while (around := self.around_cell.get(line.region)) in filled:
                line.region = around

    def handle_data(self, data: str) -> None:
        if not self.unwanted:
            self.lines[-1].parts.append(data)
            self.lines[-1].linked += len(data) * bool(self.links)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Values averaged over their neighbours with Gaussian weights, which are scaled to 1 at the ends too."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.5) -> str:
    """The article text of a page: one line for each block, white space within it made one space.

    A line's ratio is its unlinked text length per tag. A region is content when one
    of its lines reaches ``share`` of the standard deviation of the smoothed ratios; a
    region with fewer words than its links is not. Null and empty pages give empty text.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    found = [(line, text) for line in parser.lines if (text := " ".join("".join(line.parts).split()))]
    if not found:
        return ""
    parser.join_cells({line.region for line, _ in found})
    ratios = np.array([max(0, len(text) - line.linked) / max(1, line.tags) for line, text in found])
    smooth = smoothed(ratios, sigma)
    dense = smooth >= min(share * smooth.std(), smooth.max())
    content = {line.region for (line, _), is_dense, ratio in zip(found, dense, ratios) if is_dense and ratio > 0}
    return "\n".join(text for line, text in found if line.region in content)


def extracted(html: Column) -> Column:
    """``main_text`` of a column of pages."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None) if len(pages) else pages

    return texts(html)
