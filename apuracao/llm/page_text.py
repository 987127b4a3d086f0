"""Main text of web pages by wrapper induction over the pages of one host.

The pages of a host are mostly filled-in copies of one template.  Pages are
parsed into trees and aligned with one typical page by simple tree matching.
Texts which stay the same on nearly all aligned pages belong to the template;
what varies fills its slots.  The page's text is what fills the article's slots.
Menus, adverts and the like vary as well, and are told by their element or name.

Two pages are enough to learn from, if they hold different articles.  Few pages
may share a line by chance, so there it must also stand at the same place.

A host's pages are dealt into groups of about ``GROUP_BYTES``, each of which
learns the template for itself, so no host is too large for a task.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.llm.urls import url_host
from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused

GROUP_BYTES = 8 << 20
# A text is the template's if this share of the other pages has it where the typical page does.
TEMPLATE_SHARE = 0.95
# With fewer pages than this, it must be as far from the start or end of its slot on each of them.
MANY_PAGES = 20
# Two pages hold different articles if so many words of each are its own, and less than this share of its word pairs is in both.
OWN_WORDS, COPIED_SHARE = 12, 0.3
# Elements nested deeper than this are taken as part of the one at this depth.
MAX_DEPTH = 120
# Repeated records (like a term and its description) may consist of so many differently named elements.
RECORD = 3

# Elements that run on within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
_SILENT = frozenset("script style template noscript iframe object svg math head select textarea button audio video "
                    "canvas".split())
_AROUND = frozenset("nav header footer aside form menu dialog".split())
_AROUND_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu "
                          "menubar".split())
# Words in class names and ids of what stands around an article.
_AROUND_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
                          "cookies consent gdpr notice notices alert sidebar menu nav navbar navigation breadcrumb "
                          "breadcrumbs header footer comment comments disqus reply replies share sharing social related "
                          "recommended newsletter subscribe signup popup modal overlay paywall".split())
_MAIN = frozenset(("article", "main"))
# A form that holds one of these is wrapped around the page and no part of it.
_STRUCTURE = _MAIN | frozenset("nav header footer aside h1".split())
# Within these, inline elements are running text whatever their names are.
_PROSE = frozenset("p pre li dd dt td th blockquote figcaption h1 h2 h3 h4 h5 h6".split())
# An element that someone forgot to close ends where one of these starts.
_NEVER_INSIDE = _STRUCTURE | frozenset("section p ul ol table h2 h3 h4 h5 h6".split())
# Starting one of these ends the open elements named with it, up to a container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = frozenset("ul ol dl table tbody thead tfoot td th div section article main body html nav aside footer "
                        "header form blockquote".split())


class Node:
    """A block element: its name for matching, its child nodes, and the numbers of its own texts.

    ``home`` is the node that takes its texts and children, another one only below ``MAX_DEPTH``.
    """

    __slots__ = ("tag", "name", "named", "around", "wraps", "parent", "home", "children", "texts")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        self.tag, self.name = tag, f"{tag} {names.split()[0] if names.strip() else ''}"
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
        self.named = (attributes.get("role") or "").lower() in _AROUND_ROLES or (
            tag not in _MAIN and tag not in ("html", "body") and not _AROUND_NAMES.isdisjoint(words))
        self.around, self.wraps = tag in _AROUND, False
        self.parent: Node | None = None
        self.home = self
        self.children: list[Node] = []
        self.texts: list[int] = []


class Page(HTMLParser):
    """A page as a tree of blocks and the list of its texts, in page order.

    ``main`` and ``around`` tell for each text whether it stands in an article
    and whether it stands in something around one.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.nodes, self.open, self.silent, self.line = [self.root], [self.root], None, []
        self.tags = Counter(("html",))
        self.texts: list[str] = []
        self.holders: list[Node] = []
        self.feed(html)
        self.close()
        self._end_line()
        self.main, self.around = self._surroundings()

    def _surroundings(self) -> tuple[list[bool], list[bool]]:
        inside: dict[int, tuple[bool, bool, bool]] = {}
        for node in self.nodes:
            main, element, name = inside.get(id(node.parent), (False, False, False))
            # An article may stand in a block that is named after its sidebar.
            name = node.named or (name and node.tag not in _MAIN)
            inside[id(node)] = main or node.tag in _MAIN, element or (node.around and not node.wraps), name
        found = [inside[id(node)] for node in self.holders]
        return [main for main, _, _ in found], [element or name for _, element, name in found]

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            self.open[-1].home.texts.append(len(self.texts))
            self.texts.append(text)
            self.holders.append(self.open[-1])

    def _cut(self, place: int) -> None:
        self.tags.subtract(node.tag for node in self.open[place:])
        del self.open[place:]

    def _close(self, tags: set[str] | frozenset[str]) -> None:
        if not any(self.tags[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                self._cut(place)
                return
            if self.open[place].tag in _CONTAINERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == "head" and tag not in _VOID and tag not in _SILENT and tag != "title" or (
                self.silent in ("button", "select") and tag in _NEVER_INSIDE):
            self.silent = None
        if self.silent:
            return
        node = Node(tag, dict(attrs))
        if tag in _INLINE and (not node.named or self.open[-1].tag in _PROSE):
            return
        self._end_line()
        if tag in _VOID or tag in ("html", "body"):
            return
        if tag in _SILENT:
            self.silent = tag
            return
        self._close({"p"})
        self._close(_ENDS.get(tag, frozenset()))
        node.parent = self.open[-1]
        if tag in _STRUCTURE and self.tags["form"]:
            for outer in self.open:
                outer.wraps = outer.wraps or outer.tag == "form"
        if len(self.open) < MAX_DEPTH:
            node.parent.children.append(node)
        else:
            node.home = node.parent.home
        self.nodes.append(node)
        self.open.append(node)
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = None if tag == self.silent else self.silent
            return
        place = next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k].tag == tag) if self.tags[tag] else 0
        if place or tag not in _INLINE:
            self._end_line()
        if place:
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.line.append(data)


class Slot:
    """Nodes of one name that follow each other, or alternate in records, as one repeated node with all they hold."""

    __slots__ = ("name", "texts", "children")

    def __init__(self, nodes: list[Node]):
        self.name = nodes[0].name
        self.texts = [text for node in nodes for text in node.texts]
        runs: list[list[Node]] = []
        for node in nodes:
            for child in node.children:
                run = next((r for r in runs[:-RECORD - 1:-1] if r[0].name == child.name), None)
                if run is None:
                    runs.append([child])
                else:
                    run.append(child)
        self.children = [Slot(run) for run in runs]


def match_trees(left: Slot, right: Slot) -> list[tuple[Slot, Slot]]:
    """Simple tree matching: the most pairs of equally named slots that keep order and descent."""
    if left.name != right.name:
        return []
    found = {(i, j): match_trees(a, b) for i, a in enumerate(left.children) for j, b in enumerate(right.children)
             if a.name == b.name}
    # most[i][j]: pairs among the first i and the first j children.
    most = [[0] * (len(right.children) + 1)]
    for i in range(len(left.children)):
        above, row = most[-1], [0]
        for j in range(len(right.children)):
            row.append(max(above[j + 1], row[j], above[j] + len(found.get((i, j), ()))))
        most.append(row)
    pairs, i, j = [(left, right)], len(left.children), len(right.children)
    while i and j:
        if most[i][j] == most[i - 1][j]:
            i -= 1
        elif most[i][j] == most[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += found[i, j]
    return pairs


def _differ(mine: list[str], theirs: list[str]) -> bool:
    """Whether what two pages don't share are two articles, and not one with a few changes."""
    pairs = []
    for texts in (mine, theirs):
        words = " ".join(texts).split()
        if len(words) < OWN_WORDS:
            return False
        pairs.append(set(zip(words, words[1:], strict=False)))
    return len(pairs[0] & pairs[1]) < COPIED_SHARE * min(map(len, pairs))


def template_texts(pages: list[Page]) -> list[set[int]]:
    """For each page, the numbers of those texts that belong to the template.

    Copies of the typical page, also slightly changed ones, say nothing about
    what the template holds; those of another page count once.
    """
    typical = sorted(range(len(pages)), key=lambda k: (sum(map(len, pages[k].texts)), k))[len(pages) // 2]
    sample = pages[typical]
    root, usual = Slot([sample.root]), set(sample.texts)
    aligned, known, seen, shared, first, last = [], set(), Counter(), Counter(), Counter(), Counter()
    for page in pages:
        same = [(a, b) for a, b in match_trees(root, Slot([page.root])) if a.texts and b.texts]
        aligned.append(same)
        own = [text for text, around in zip(page.texts, page.around, strict=True) if not around and text not in usual]
        texts = set(page.texts)
        others = [text for text, around in zip(sample.texts, sample.around, strict=True) if not around and text not in texts]
        if tuple(own) in known or not _differ(own, others):
            continue
        known.add(tuple(own))
        for a, b in same:
            mine, theirs = [sample.texts[k] for k in a.texts], [page.texts[k] for k in b.texts]
            both = set(mine) & set(theirs)
            seen.update((id(a), text) for text in set(mine))
            shared.update((id(a), text) for text in both)
            first.update((id(a), text) for text in both if mine.index(text) == theirs.index(text))
            last.update((id(a), text) for text in both if mine[::-1].index(text) == theirs[::-1].index(text))
    fixed = {key for key, n in seen.items() if shared[key] >= TEMPLATE_SHARE * n and (
        n >= MANY_PAGES or n in (first[key], last[key]))}
    return [{k for a, b in same for k in b.texts if (id(a), page.texts[k]) in fixed}
            for page, same in zip(pages, aligned, strict=True)]


def _widest(page: Page, left: set[int]) -> set[int]:
    """Texts of the innermost element that holds most of what is left, for pages without an article."""
    def held(node: Node) -> set[int]:
        return set(node.texts).union(*map(held, node.children))

    node, size = page.root, sum(len(page.texts[k]) for k in left)
    while True:
        inner = next((c for c in node.children if 5 * sum(len(page.texts[k]) for k in held(c) & left) > 4 * size), None)
        if inner is None or inner.tag == "p":
            return held(node) & left
        node = inner


def main_texts(htmls: list[str | None]) -> list[str]:
    """Main texts of pages that are built alike."""
    pages = [Page(html or "") for html in htmls]
    out = []
    for page, fixed in zip(pages, template_texts(pages), strict=True):
        left = {k for k in range(len(page.texts)) if k not in fixed and not page.around[k]}
        chosen = {k for k in left if page.main[k]} if any(page.main) else _widest(page, left) if left else left
        out.append(" ".join(page.texts[k] for k in sorted(chosen)))
    return out


def _extract(table: pa.Table) -> pa.Table:
    texts = main_texts(table.column("html").to_pylist())
    return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string()),
                     "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (never null) and ``n_chars`` of every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by one
    space.  Null and empty pages, and those without an article's text, have an
    empty text.  Pages without a host are aligned with each other.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", url_host(F.col("url")).alias("host"))
    groups = rows.groupBy("host").agg(F.ceil(F.coalesce(F.sum(F.octet_length("html")), F.lit(0)) / GROUP_BYTES + 1e-9)
                                      .alias("groups"))
    return rows.join(sized_broadcast(reused(groups)), "host") \
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "groups")) \
        .groupBy("host", "part").applyInArrow(_extract, "page_id long, url string, text string, n_chars long")
