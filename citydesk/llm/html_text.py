"""The main text of web pages, without menus, notices, adverts and comments.

A page is read into a tree of block elements and the runs of text between
them. Boosted trees score every node from its tag, its class and id words,
how much text and how many links its subtree holds, its depth and its siblings.
The choice is then made for the whole tree at once: a node can be kept only if
its parent is, and the kept part with the highest total score wins. So a menu
inside the article goes and a paragraph is never kept out of a dropped sidebar.

The trees are trained on made-up pages of many layouts (``training_pages``),
whose main text is known.

Defined results: a null or empty page has an empty text; a page that is text
without markup is kept as it is; unclosed and stray tags are tolerated; other
columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm import boosted_trees
from citydesk.llm.batches import bound_batches
from citydesk.llm.training_pages import MAIN, make_pages
from citydesk.sources.tables import read_table

TRAINING_PAGES = 800
TREES, DEPTH = 30, 4

# Block elements by what they usually hold; other elements are part of the text around them.
KINDS = {
    kind: set(tags.split())
    for kind, tags in {
        "text": "p pre blockquote dd dt figcaption address",
        "heading": "h1 h2 h3 h4 h5 h6",
        "item": "li tr td th caption",
        "list": "ul ol dl table tbody thead tfoot menu",
        "figure": "figure details summary fieldset",
        "article": "article main",
        "group": "div section body html center",
        "header": "header hgroup",
        "menu": "nav",
        "footer": "footer",
        "aside": "aside dialog",
        "form": "form",
    }.items()
}
KIND_OF = {tag: code for code, (_, tags) in enumerate(KINDS.items(), 1) for tag in tags}
RUN = 0
#: Kinds from this one on set a part of the page apart.
FIRST_SECTION = KIND_OF["article"]
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("head title script style template noscript iframe object svg annotation annotation-xml select textarea button canvas audio video".split())
#: Unread elements that hold no paragraphs, lists or sections: where one of these opens, the end tag is missing.
SHORT_UNREAD = {"button", "select", "svg"}
#: An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in class, id and role that speak for boilerplate or for the main text.
BOILERPLATE = set(
    "ad ads advert advertisement banner bar breadcrumb breadcrumbs comment comments commentlist consent cookie copyright "
    "disclaimer discussion disqus footer form gdpr header legal login masthead menu meta modal nav navbar navigation "
    "newsletter notice outbrain pager pagination popup privacy promo promoted recommended related replies reply respond "
    "search share sharing shoutbox sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar "
    "topbar widget alert aside".split()
)
MAIN_TEXT = set("article articlebody body content entry main page post prose story text".split())
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """Block elements and text runs of a page, in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.kind, self.depth, self.end = [-1], [KIND_OF["div"]], [0], [0]
        self.tokens: list[tuple[int, int]] = [(0, 0)]
        self.texts: list[str | None] = [None]
        self.linked: list[int] = [0]
        self.controls: list[int] = [0]
        self.section = [0]
        self.inherited: list[tuple[int, int]] = [(0, 0)]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.counts: Counter[str] = Counter()
        self.held: list[str] = []
        self.held_links = self.in_link = self.unread = 0
        self.unread_tag = ""
        #: Elements open within the unread part.
        self.passed: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._flush()
        while self.open:
            self._close_last()

    def _add(self, kind: int, tokens: tuple[int, int], text: str | None, linked: int) -> int:
        at, parent = len(self.parent), self.open[-1][1]
        self.parent.append(parent)
        self.kind.append(kind)
        self.depth.append(len(self.open))
        self.tokens.append(tokens)
        self.texts.append(text)
        self.linked.append(linked)
        self.controls.append(0)
        self.end.append(at + 1)
        self.section.append(at if kind >= FIRST_SECTION else self.section[parent])
        above = self.inherited[parent]
        self.inherited.append((above[0] + tokens[0], above[1] + tokens[1]))
        return at

    def _flush(self) -> None:
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                self._add(RUN, (0, 0), text, min(self.held_links, len(text)))
            self.held, self.held_links = [], 0

    def _close_last(self) -> None:
        tag, node = self.open.pop()
        self.counts[tag] -= 1
        self.end[node] = len(self.parent)

    def _close_to(self, tags: set[str], within: set[str]) -> None:
        """Close open elements up to the innermost of ``tags``, unless one of ``within`` is nearer."""
        if not any(self.counts[t] > 0 for t in tags):
            return
        for tag, _ in reversed(self.open):
            if tag in tags:
                while self.open[-1][0] != tag:
                    self._close_last()
                self._close_last()
                return
            if tag in within:
                return

    def _ends_unread(self, tag: str) -> bool:
        """Whether an opening tag shows that the end tag of the unread element is missing."""
        if self.unread_tag not in SHORT_UNREAD or self.passed["foreignobject"]:
            return False
        return tag in KIND_OF and tag != "div" or tag == self.unread_tag != "svg"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread and self._ends_unread(tag):
            self.unread = 0
        if self.unread:
            self.unread += tag == self.unread_tag
            self.passed[tag] += 1
        elif tag in UNREAD and tag != "head":
            self.unread, self.unread_tag = 1, tag
            self.passed.clear()
            self.controls[self.open[-1][1]] += tag in ("select", "textarea", "button")
        elif tag == "a":
            self.in_link = 1
        elif tag in ("br", "hr"):
            self.held.append(" ")
        elif tag in VOID:
            self.controls[self.open[-1][1]] += tag == "input"
        elif tag in KIND_OF:
            self._flush()
            self.in_link = 0
            if KIND_OF[tag] != KIND_OF["td"] or tag in ENDS:
                self._close_to({"p"}, set(KINDS["group"] | KINDS["item"] | KINDS["article"]))
            if tag in ENDS:
                self._close_to(ENDS[tag], KINDS["list"])
            words = [w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in TOKEN.findall(v)]
            tokens = (sum(w in BOILERPLATE for w in words), sum(w in MAIN_TEXT for w in words))
            self.open.append((tag, self._add(KIND_OF[tag], tokens, None, 0)))
            self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unread and tag in KIND_OF and not self.passed[tag] and self.counts[tag] > 0:
            # An element around the unread one closes, so that one ends too.
            self.unread = 0
        if self.unread:
            self.unread -= tag == self.unread_tag
            self.passed[tag] -= self.passed[tag] > 0
        elif tag == "a":
            self.in_link = 0
        elif tag in KIND_OF and self.counts[tag] > 0:
            self._flush()
            self._close_to({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.held.append(data)
            if self.in_link:
                self.held_links += len(data)


#: Features (by place) that a node also gets from the elements around it: tag, amount of text, links, marks, share, words.
CONTEXT = [0, 1, 2, 4, 11, 14, 15]


def node_features(trees: list[PageTree]) -> np.ndarray:
    """One row of features per node of all the pages."""
    sizes = np.array([len(t.parent) for t in trees])
    first = np.cumsum(sizes) - sizes
    base = np.repeat(first, sizes)

    def joined(name: str) -> np.ndarray:
        return np.concatenate([np.array(getattr(t, name)) for t in trees])

    parent, end, kind, depth = joined("parent"), joined("end") + base, joined("kind"), joined("depth")
    parent = np.where(parent < 0, 0, parent) + base
    at = np.arange(len(parent))
    text = [x or "" for t in trees for x in t.texts]
    chars = np.array([len(x) for x in text])
    stops = np.array([x.count(".") + x.count(",") for x in text])

    def below(values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(values)]
        return total[end] - total[at]

    all_chars, links, marks, runs = below(chars), below(joined("linked")), below(stops), below(kind == RUN)
    controls, blocks = below(joined("controls")), end - at
    tokens = joined("tokens")
    children = np.bincount(parent[at != base], minlength=len(at))
    page = np.maximum(all_chars[base], 1)
    before = np.r_[0, np.cumsum(chars)][at] - np.r_[0, np.cumsum(chars)][base]
    around = np.maximum(all_chars[parent], 1)
    siblings = np.maximum(children[parent], 1)
    own = [
        kind,
        np.log1p(all_chars),
        links / np.maximum(all_chars, 1),
        all_chars / blocks,
        marks / np.maximum(all_chars, 1),
        all_chars / np.maximum(runs, 1),
        depth,
        children,
        siblings,
        all_chars / around,
        (around / siblings) / np.maximum(all_chars, 1),
        all_chars / page,
        before / page,
        controls,
        tokens[:, 0],
        tokens[:, 1],
    ]
    own = np.stack(own, axis=1).astype(np.float64)
    # What a node stands in: its parent, and the nearest element that sets a part of the page apart.
    return np.hstack([own, joined("inherited"), own[parent][:, CONTEXT], own[joined("section") + base][:, CONTEXT]])


def keep_nodes(tree: PageTree, score: np.ndarray) -> np.ndarray:
    """The part of the tree with the highest total score in which no kept node has a dropped parent."""
    best = score.tolist()
    parent = tree.parent
    for at in range(len(best) - 1, 0, -1):
        if best[at] > 0:
            best[parent[at]] += best[at]
    kept = [True] * len(best)
    for at in range(1, len(best)):
        kept[at] = kept[parent[at]] and best[at] > 0
    return np.array(kept)


def train() -> list[boosted_trees.Tree]:
    """Boosted trees fitted to the nodes of made-up pages."""
    pages = [PageTree(html) for html in make_pages(TRAINING_PAGES)]
    labels = []
    for tree in pages:
        main = [int(bool(text) and MAIN in text) for text in tree.texts]
        for at in range(len(main) - 1, 0, -1):
            main[tree.parent[at]] |= main[at]
        labels += main
        tree.texts = [text and text.replace(MAIN, "") for text in tree.texts]
    return boosted_trees.fit(node_features(pages), np.array(labels, dtype=np.float64), TREES, DEPTH)


def extract(model: list[boosted_trees.Tree], pages: list[str | None]) -> list[str]:
    """Main text of each page: its blocks in page order with an empty line between them."""
    trees = [PageTree(html or "") for html in pages]
    if not trees:
        return []
    scores = boosted_trees.log_odds(model, node_features(trees))
    out, at = [], 0
    for tree in trees:
        n = len(tree.parent)
        if n == 1 + tree.kind[1:].count(RUN):
            out.append("\n\n".join(filter(None, tree.texts)))
        else:
            kept = keep_nodes(tree, scores[at : at + n])
            out.append("\n\n".join(text for text, keep in zip(tree.texts, kept, strict=True) if keep and text))
        at += n
    return out


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with a column text instead of their markup."""
    bound_batches(pages.sparkSession)
    model = train()

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            html = batch.tolist()
            yield pd.Series([t for at in range(0, len(html), 200) for t in extract(model, html[at : at + 200])], dtype=object)

    return pages.withColumn("text", text_of(html_col)).drop(html_col)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
