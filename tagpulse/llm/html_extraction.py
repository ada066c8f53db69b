"""Main text of web pages from a stream of parser events.

A page is read as lines, one for each block of text, and no tree is built. A line's ratio of text to tags is high in
prose and low in menus. The ratios are smoothed over neighbouring lines and split into two clusters, the upper
being prose. The content region is the innermost element that holds every article with prose or, on pages whose prose
mostly stands outside articles, all prose. All of its lines are kept, short ones too, except those inside
elements that are boilerplate by their kind or name. A name that may as well be a topic counts only if links make up
most of the element's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm import text as X

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Block elements that end by themselves, so often left open that they tell nothing about regions.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
BOILERPLATE = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg "
                        "math canvas audio video dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_PLACES = "(?:(?:site|page|global|main|top|bottom|left|right)[-_]?)?"
_WORDS = ("(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|sidebar|side|menu|nav|navbar|navigation|footer|header|masthead"
          "|breadcrumbs?|comments?|replies|disqus|cookies?|consent|notices?|alert|newsletter|subscribe|signup|share|sharing|social"
          "|related|recommended|widget|popup|modal|login|pagination|pager)")
_PARTS = ("(?:area|bar|block|bottom|box|btn|buttons?|container|content|form|group|icons?|inner|items?|left|links?|list|main|outer|overlay|panel"
          "|posts?|right|section|slot|thread|toggle|top|unit|wrap|wrapper|[0-9]+)")
#: Names made of such words alone are boilerplate; names that only start with one, as in ``login-flow``, may be a topic.
NAMES = re.compile(f"{_PLACES}{_WORDS}(?:[-_]*(?:{_WORDS}|{_PARTS}))*", re.I)
TOPICS = re.compile(f"{_PLACES}{_WORDS}[-_].*", re.I)
#: Elements that hold a whole piece of content, its headline and all sections included.
WHOLE = ("article", "main")
#: Share of the prose in such elements from which on they alone tell where the content is.
MOST = 0.6


class PageLines(HTMLParser):
    """Collects lines of text, each with its number of tags and the element that it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.stack = [0], [("", 0, False)]
        #: How many elements of each name are on the stack.
        self.open = Counter()
        #: For each element, the outermost article or main element around it, or 0.
        self.wholes = [0]
        #: Elements that are boilerplate if most of their text is links.
        self.doubtful = []
        self.texts, self.tags, self.places, self.linked = [], [], [], []
        self.pieces, self.count, self.in_link, self.link_chars = [], 0, False, 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.stack[-1][2]:
            self.texts.append(text)
            self.tags.append(self.count)
            self.places.append(self.stack[-1][1])
            self.linked.append(self.link_chars)
        self.pieces, self.count, self.link_chars = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag in INLINE and not attrs:
            self.count += 1
            return
        hidden = self.is_boilerplate(tag, dict(attrs))
        if tag in INLINE and not hidden:
            self.count += 1
            return
        self.end_line()
        self.count = 1
        doubtful = not hidden and bool(attrs) and self.is_named(tag, dict(attrs), TOPICS)
        if tag not in VOID and (hidden or doubtful or tag not in LOOSE):
            parent = self.stack[-1][1]
            self.wholes.append(self.wholes[parent] or (len(self.parents) if tag in WHOLE else 0))
            self.parents.append(parent)
            self.stack.append((tag, len(self.parents) - 1, hidden or self.stack[-1][2]))
            self.open[tag] += 1
            if doubtful:
                self.doubtful.append(len(self.parents) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1][0] == tag and tag in ("svg", "math"):
            self.handle_endtag(tag)

    def is_boilerplate(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "main", "article"):
            return False
        if tag in BOILERPLATE or tag == "header" and not any(name in ("article", "main") for name, _, _ in self.stack):
            return True
        if not attrs:
            return False
        return ("hidden" in attrs or (attrs.get("role") or "").lower() in ROLES
                or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
                or self.is_named(tag, attrs, NAMES))

    @staticmethod
    def is_named(tag: str, attrs: dict, pattern: re.Pattern) -> bool:
        names = [*(attrs.get("class") or "").split(), attrs.get("id") or ""]
        return tag not in ("html", "body", "main", "article", "h1", "h2", "h3") and any(map(pattern.fullmatch, names))

    def handle_endtag(self, tag: str) -> None:
        self.count += 1
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_line()
        if self.open[tag]:
            self.end_line()
            closed = None
            while closed != tag:
                closed = self.stack.pop()[0]
                self.open[closed] -= 1

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.in_link:
            self.link_chars += len(data.strip())

    def drop_link_lists(self) -> None:
        """Remove the lines of doubtful elements whose text is mostly links."""
        if not self.doubtful:
            return
        sizes = np.zeros((len(self.parents), 2))
        np.add.at(sizes, self.places, np.array([[len(text), linked] for text, linked in zip(self.texts, self.linked)]).reshape(-1, 2))
        for i in range(len(self.parents) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        dropped = np.zeros(len(self.parents), bool)
        dropped[self.doubtful] = (2 * sizes[:, 1] > sizes[:, 0])[self.doubtful]
        for i in range(1, len(self.parents)):
            dropped[i] |= dropped[self.parents[i]]
        left = [i for i, place in enumerate(self.places) if not dropped[place]]
        self.texts, self.tags, self.places = ([column[i] for i in left] for column in (self.texts, self.tags, self.places))


def prose_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the upper of two clusters after Gaussian smoothing; all if they don't differ."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    weights = np.exp(-reach**2 / (2 * sigma**2))
    smooth = np.convolve(np.pad(ratios, len(reach) // 2, mode="edge"), weights / weights.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        upper = smooth > threshold
        if upper.all() or not upper.any():
            return np.ones(len(ratios), bool)
        before, threshold = threshold, (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if before == threshold:
            break
    return smooth > threshold if (smooth > threshold).any() else np.ones(len(ratios), bool)


def main_text(html: str | None) -> str:
    """The main text of one page: white space inside a block is one space, and so is the gap between blocks."""
    page = PageLines()
    page.feed(html or "")
    rest = page.rawdata
    if re.match(r"<[a-zA-Z/!?]", rest):
        page.rawdata = ""
    page.close()
    page.end_line()
    page.drop_link_lists()
    if not page.texts:
        return ""
    sizes = np.array([len(text) for text in page.texts], float)
    prose = prose_lines(sizes / np.maximum(1, page.tags))
    places, amounts = np.array(page.places), sizes * prose
    wholes = np.array(page.wholes)[places]
    if amounts[wholes > 0].sum() >= MOST * amounts.sum():
        amounts[wholes == 0] = 0
    weight = np.zeros(len(page.parents))
    np.add.at(weight, np.where(wholes > 0, wholes, places), amounts)
    parents = page.parents
    for i in range(len(parents) - 1, 0, -1):
        weight[parents[i]] += weight[i]
    region = max(np.flatnonzero(weight == weight[0]).tolist())
    inside = np.zeros(len(parents), bool)
    inside[region] = True
    for i in range(region + 1, len(parents)):
        inside[i] = inside[parents[i]]
    return " ".join(text for text, place in zip(page.texts, page.places) if inside[place])


def extract_text(pages: DataFrame, keep: tuple = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page with ``text``, its main text, empty if it has none.

    Null and empty pages give an empty text; markup that breaks off is dropped; repeated rows give equal texts.
    """
    return X.add_columns(pages, list(keep), lambda column: [pa.array([main_text(v.as_py()) for v in column], pa.string())],
                         "text string", ("html",))
