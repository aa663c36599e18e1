"""The main text of a web page, found by scoring its element tree.

Paragraphs earn points for their length and commas, less the more of them is
link text, and pass half of their points on at every step up the tree.  The
element with the most points, its siblings that look like content, and the
article that surrounds them make the main text.  Elements that are never part
of it, such as menus and form controls, have no text in the tree.  Forms, and elements that only a
class or id calls a notice, an advert, comments or the like, count less, and are
left out unless they still outweigh the rest of the page, as a form around the whole page does.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.sources.tables import read_table

DROPPED = frozenset("""nav footer aside script style noscript template iframe svg canvas object button
                       select textarea label datalist dialog menu title audio video map""".split())
BLOCKS = frozenset("""html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption
                      thead tbody tfoot tr td th blockquote pre figure figcaption address details summary hr center
                      form fieldset hgroup search""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PEERS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
ENDS_P = BLOCKS | frozenset("nav footer aside menu dialog".split())
ELEMENTS = BLOCKS | DROPPED
ROOTS = frozenset(["html", "body", "main", "article"])
# Words in a class or id that mark what surrounds an article.
CLUTTER = re.compile(r"""(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|notification|alert|popup
                         |modal|overlay|newsletter|subscri\w*|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|masthead
                         |footer|comments?|commentlist|disqus|replies|respond|related|recommend\w*|share|sharing|social
                         |toolbar|pagination|pager|login|signup|site-?header|page-?header)(?![a-z])""", re.X)
COMMENTS = re.compile(r"(?<![a-z])(comments?|commentlist|disqus|replies|respond)(?![a-z])")
# Words that say nothing against the clutter beside them in a name, as in "share-buttons".
PLAIN = frozenset("""js box wrap wrapper container area section block bar inner outer item items list link links button buttons
                     btn icon icons post posts article articles story stories page site header top bottom left right main
                     content text title form tag tags""".split())
CONTENT = frozenset("content article post entry story main body".split())
MENTIONED = 0.5  # weight of an element whose name has a word of clutter among others, as in "has-sidebar"
NAMED = 0.25  # of one that is named as clutter, and of forms
DISCUSSED = 0.05  # of comments, which can be much longer than the article
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar form".split())
SIBLING_SHARE = 0.2  # of the best element's points that makes a sibling content


def name_weight(tag: str, attrs: list) -> float:
    """How much the text of an element counts by its tag, class and id; 1 if they have no word of clutter."""
    if tag == "form":
        return NAMED
    own = {k: (v or "").lower() for k, v in attrs}
    classes, name = own.get("class", "").split(), own.get("id", "")
    if tag in ROOTS or tag in HEADINGS or not CLUTTER.search(" ".join([*classes, name])):
        return 1.0
    if tag == "section" and not COMMENTS.search(name):
        name = ""  # it tells the subject of the section
    for word in [*classes, name]:
        parts = [part for part in re.split("[^a-z]+", word) if len(part) > 1]
        if (CLUTTER.search(word) and all(part in PLAIN or CLUTTER.fullmatch(part) for part in parts)
                and CONTENT.isdisjoint(classes)):
            return DISCUSSED if COMMENTS.search(word) else NAMED
    return MENTIONED


class PageTree(HTMLParser):
    """Element tree of a page, with one entry per block of text.

    Dropped elements are in the tree without their text, so that they end where
    any other element does, also without an end tag of their own.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["#page"], [-1]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of link text
        self.open, self.text = [0], []
        self.elements = [0]  # places in ``open`` that are no hidden parts of a line
        self.open_tags: Counter[str] = Counter()
        self.weights: dict[int, float] = {}  # of elements that a name marks as clutter
        self.linked, self.links = 0, 0
        self.dropped = 0  # place in ``open`` of the outermost dropped element
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append((self.open[-1], " ".join(words), self.linked))
        self.text, self.linked = [], 0

    def enter(self, tag: str) -> None:
        if tag in BLOCKS and not self.dropped:
            self.end_block()
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        if tag in ELEMENTS:
            self.elements.append(len(self.open))
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1

    def leave(self, place: int) -> None:
        seen = self.open[place:self.dropped + 1 if self.dropped else None]
        if any(self.tags[i] in BLOCKS for i in seen):
            self.end_block()
        self.open_tags.subtract(self.tags[i] for i in self.open[place:])
        del self.open[place:]
        while self.elements[-1] >= place:
            self.elements.pop()
        if place <= self.dropped:
            self.dropped = 0

    def end_before(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        for ends in (lambda t: t == "p" and tag in ENDS_P or t in HEADINGS and tag in HEADINGS,
                     lambda t: t in PEERS.get(tag, ())):
            place = self.elements[-1]
            if place and ends(self.tags[self.open[place]]):
                self.leave(place)

    def is_clutter(self, tag: str, attrs: list) -> bool:
        if tag in DROPPED:
            return True
        if tag in ROOTS or tag not in BLOCKS and tag not in ("span", "a", "b", "i", "em", "strong", "label"):
            return False
        if tag == "header" and not self.open_tags["article"] and not self.open_tags["main"]:
            return True
        own = {k: (v or "").lower() for k, v in attrs}
        return ("hidden" in own or own.get("aria-hidden") == "true" or own.get("role") in ROLES
                or "display:none" in own.get("style", "").replace(" ", ""))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_before(tag)
                self.end_block()
            elif tag == "br" and not self.dropped:
                self.text.append(" ")
            return
        if tag in ELEMENTS:
            self.end_before(tag)
        if not self.dropped and (attrs or tag in DROPPED or tag == "header") and self.is_clutter(tag, attrs):
            self.enter(tag)
            self.dropped = len(self.open) - 1
        elif tag in BLOCKS or self.dropped and (tag in DROPPED or tag == self.tags[self.open[self.dropped]]):
            self.enter(tag)
            if (attrs or tag == "form") and not self.dropped and (weight := name_weight(tag, attrs)) < 1:
                self.weights[self.open[-1]] = weight
        elif tag == "a" and not self.dropped:
            self.links += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.leave(next(i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag))
        elif tag == "a" and not self.dropped:
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def worth(text: str, links: int) -> float:
    """Points of a block of text."""
    return (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - links / len(text))


def without_clutter(page: PageTree) -> list[tuple[int, str, int]]:
    """The blocks of a page outside elements that are clutter by their name and by their weight.

    An element named as clutter stays if its lowered points are more than those
    of all the rest; one whose name only mentions it, also if it isn't mostly links.
    """
    if not page.weights:
        return page.blocks
    size = len(page.tags)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, links in page.blocks:
        points[element] += worth(text, links) if page.tags[element] not in HEADINGS else 0
        chars[element] += len(text)
        linked[element] += links
    for i in range(size - 1, 0, -1):  # children come after their parents
        up = page.parents[i]
        points[up] += points[i] * page.weights.get(i, 1)
        chars[up] += chars[i]
        linked[up] += linked[i]
    rest, stays = [0.0] * size, [True] * size
    for i in range(1, size):
        up, weight = page.parents[i], page.weights.get(i, 1)
        rest[i] = rest[up] + points[up] - points[i] * weight
        stays[i] = stays[up] and (weight == 1 or weight == MENTIONED and linked[i] < chars[i] / 2
                                  or points[i] * weight > rest[i])
    return [block for block in page.blocks if stays[block[0]]]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text in page order, one per line; empty if there is none."""
    page = PageTree(html or "")
    blocks = without_clutter(page)
    if not blocks:
        return ""
    size = len(page.tags)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, links in blocks:
        chars[element] += len(text)
        linked[element] += links
        if page.tags[element] not in HEADINGS:
            share = worth(text, links)
            points[element] += share if page.tags[element] != "p" else 0
            if page.tags[element] == "p":
                points[page.parents[element]] += share
    own = points[:]
    for i in range(size - 1, 0, -1):  # children come after their parents
        up = page.parents[i]
        points[up] += points[i] / 2
        chars[up] += chars[i]
        linked[up] += linked[i]
    density = [min(1.0, b / a) if a else 0.0 for a, b in zip(chars, linked)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(size), key=lambda i: (score[i], -i))
    article = best
    while article and page.tags[article] not in ("article", "main"):
        article = page.parents[article]
    if article:
        chosen = {article} | {i for i in range(size) if page.tags[i] == page.tags[article] == "article"
                              and page.parents[i] == page.parents[article] and density[i] < 0.3
                              and score[i] >= SIBLING_SHARE * score[article]}
    elif "article" in page.tags and not any(own):
        chosen = {page.tags.index("article")}
    else:
        chosen = {i for i in range(size) if i == best or best and page.parents[i] == page.parents[best] and density[i] < 0.3
                  and (page.tags[i] in HEADINGS or page.tags[i] == "p" or score[i] >= SIBLING_SHARE * score[best])}
    inside = [False] * size
    for i in range(size):
        inside[i] = i in chosen or i > 0 and inside[page.parents[i]]
    return "\n".join(text for element, text, _ in blocks if inside[element])


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(html) for html in pages], dtype=object)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``.

    A null or empty page, or one without text, gives an empty text.  An
    existing column ``text`` is replaced.
    """
    return pages.withColumn("text", _main_texts.asNondeterministic()("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
