"""The main text of web pages, without what surrounds it.

A page is read as a tree of elements and pieces of text. Boosted trees judge
every node by what is in it (text, links, punctuation, density), where it stands
(depth, siblings, place in the page) and what it and its ancestors are called.
Single judgements may contradict each other, as a paragraph of comments looks
like one of the article. So a page is decided as a whole: of all choices in
which nothing is kept below a node that is left out, the likeliest one is taken.
"""

from __future__ import annotations

import html
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from modelcatalog.llm.boosting import BoostedTrees
from modelcatalog.llm.common import map_batches
from modelcatalog.llm.page_samples import MARK, NAMES, sample_page

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_STOPS = re.compile("[.,;:!?]")
#: Elements without content, and those whose content isn't text of the page.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_HIDDEN = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "select", "noframes"}
#: Elements within a line; all others begin and end a block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Open elements that a start tag ends, and where the search for them stops.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
_PARAGRAPH = ({"p"}, {"table", "td", "th", "button"})

#: Elements that say what all below them is, and those that only say it of themselves.
_REGIONS = ["article", "main", "section", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "a", "button"]
_OWN = ["p", "h1", "h2", "h3", "h4", "li", "div", "span", "td", "blockquote", "pre", "body", "html", "b", "label"]
_KINDS = sorted(set(NAMES.values()))
_BITS = {name: 1 << i for i, name in enumerate([*_KINDS, *[f"<{t}" for t in _REGIONS], *[f"={t}" for t in [*_REGIONS, *_OWN]]])}
_PASSED_ON = sum(b for n, b in _BITS.items() if n[0] != "=")
_AROUND = sum(b for n, b in _BITS.items() if n in _KINDS and n != "main text" or n in ("<nav", "<header", "<footer", "<aside", "<form", "<button"))
_WIDTH = -(-len(_BITS) // 8)


class Page:
    """Nodes of a page in document order, and its pieces of text."""

    def __init__(self, source: str):
        self.parent, self.bits, self.depth, self.kind = [-1], [0], [0], [0]  # kind: 0 element, 1 text, 2 paragraph
        self.size, self.links, self.stops = [0], [0], [0]
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self._read(source)

    def _add(self, parent: int, bits: int, kind: int, text: str = "") -> int:
        self.parent.append(parent)
        self.bits.append(bits)
        self.depth.append(self.depth[parent] + 1)
        self.kind.append(kind)
        self.size.append(len(text))
        self.links.append(len(text) if bits & _BITS["<a"] else 0)
        self.stops.append(len(_STOPS.findall(text)))
        return len(self.parent) - 1

    def _read(self, source: str) -> None:
        open_tags, nodes, count = ["#"], [0], {}
        at = block = 0

        def close(upto: int) -> None:
            for tag in open_tags[upto:]:
                count[tag] -= 1
            del open_tags[upto:], nodes[upto:]

        def text(upto: int) -> None:
            if at < upto:
                piece, own = html.unescape(source[at:upto]), nodes[-1]
                if piece.strip():
                    own = self._add(own, self.bits[own], 1, piece)
                self.pieces.append((own, block, piece))

        while m := _MARKUP.search(source, at):
            text(m.start())
            at, tag = m.end(), (m[2] or "").lower()
            if not tag:
                continue
            if tag not in _INLINE:
                block += 1
            if m[1]:
                if count.get(tag) and tag not in ("html", "body"):
                    close(len(open_tags) - 1 - open_tags[::-1].index(tag))
                continue
            if tag in _HIDDEN:
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag in _VOID:
                continue
            for rule in (_ENDS.get(tag), None if tag in _INLINE else _PARAGRAPH):
                if rule and any(count.get(t) for t in rule[0]):
                    for k in range(len(open_tags) - 1, 0, -1):
                        if open_tags[k] in rule[0]:
                            close(k)
                            break
                        if open_tags[k] in rule[1]:
                            break
            own = _BITS.get(f"<{tag}", 0) | _BITS.get(f"={tag}", 0)
            for names in _NAMED.findall(m[3]) if m[3] else ():
                for name in re.findall("[a-z]+", "".join(names).lower()):
                    own |= _BITS.get(NAMES.get(name), 0)
            nodes.append(self._add(nodes[-1], self.bits[nodes[-1]] & _PASSED_ON | own, 2 if tag == "p" else 0))
            open_tags.append(tag)
            count[tag] = count.get(tag, 0) + 1
        text(len(source))

    def features(self) -> np.ndarray:
        """A row of values from 0 to 31 for each node."""
        n, parent = len(self.parent), self.parent
        before = np.cumsum([0, *self.size[:-1]])
        size, links, stops = self.size[:], self.links[:], self.stops[:]
        children, inner, paragraphs = [0] * n, [1] * n, [int(k == 2) for k in self.kind]
        for i in range(n - 1, 0, -1):
            p = parent[i]
            size[p] += size[i]
            links[p] += links[i]
            stops[p] += stops[i]
            children[p] += 1
            inner[p] += inner[i]
            paragraphs[p] += paragraphs[i]
        up = np.maximum(parent, 0)
        size, links, stops, children, inner, paragraphs = (np.array(x, float) for x in (size, links, stops, children, inner, paragraphs))
        beside = (size[up] - size) / np.maximum(children[up] - 1, 1)
        some = np.maximum(size, 1)
        numbers = [2 * np.log2(size + 1), 31 * size / max(size[0], 1), 31 * links / some, 300 * stops / some, np.array(self.depth), 4 * np.log2(children + 1),
                   2 * np.log2(beside + 1), 31 * size / np.maximum(size[up], 1), 31 * before / max(size[0], 1), 4 * np.log2(paragraphs + 1),
                   2 * np.log2(size / inner + 1), np.array(self.kind) == 1, [b & _AROUND > 0 for b in self.bits]]
        bits = np.frombuffer(b"".join(b.to_bytes(_WIDTH, "little") for b in self.bits), np.uint8).reshape(n, _WIDTH)
        return np.concatenate([np.clip(np.array(numbers).T, 0, 31).astype(np.uint8), np.unpackbits(bits, axis=1, bitorder="little")], axis=1)

    def keep(self, log_odds: np.ndarray) -> list[bool]:
        """The likeliest choice of nodes that has no kept one below one left out."""
        yes, no = (-np.logaddexp(0, -log_odds)).tolist(), (-np.logaddexp(0, log_odds)).tolist()
        for i in range(len(yes) - 1, 0, -1):  # now yes: the best choice that keeps the node; no: all below left out
            no[self.parent[i]] += no[i]
            yes[self.parent[i]] += max(yes[i], no[i])
        kept = [yes[0] > no[0]]
        for i in range(1, len(yes)):
            kept.append(kept[self.parent[i]] and yes[i] > no[i])
        return kept

    def text(self, kept: list[bool]) -> str:
        blocks: dict[int, list[str]] = {}
        for node, block, piece in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(piece)
        return " ".join(" ".join("".join(b) for b in blocks.values()).split())


@cache
def page_model(pages: int = 300, seed: int = 11) -> BoostedTrees:
    """Trees trained on ``pages`` sample pages."""
    rng, rows, yes = random.Random(seed), [], []
    for _ in range(pages):
        page = Page(sample_page(rng))
        main = [False] * len(page.parent)
        for node, _, piece in page.pieces:
            main[node] |= MARK in piece
        for i in range(len(main) - 1, 0, -1):  # what holds main text is kept itself
            main[page.parent[i]] |= main[i]
        rows.append(page.features())
        yes += main
    return BoostedTrees().fit(np.concatenate(rows), np.array(yes, float))


def main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Extract the main text of every page.

    Needs page_id, url and html; other columns are ignored. Character references
    are decoded, white space within a block becomes one space, and so do the ends
    of blocks. A null or empty page, and one without main text, gives an empty
    text. Rows that repeat a page are read each; an empty table gives an empty
    result. ``model`` judges the nodes, by default :func:`page_model`.

    Returns page_id, url, text and n_chars, its code points.
    """
    trees = model or page_model()

    def step(batches):
        for b in batches:
            texts, waiting, nodes = [], [], 0

            def finish():
                if waiting:
                    odds = trees.log_odds(np.concatenate([p.features() for p in waiting]))
                    for page, own in zip(waiting, np.split(odds, np.cumsum([len(p.parent) for p in waiting])[:-1])):
                        texts.append(page.text(page.keep(own)))
                    waiting.clear()

            for source in b["html"]:
                waiting.append(Page(source.as_py() or ""))
                nodes += len(waiting[-1].parent)
                if nodes > 20_000:
                    finish()
                    nodes = 0
            finish()
            yield {"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.selectExpr("CAST(page_id AS LONG) AS page_id", "url", "html"), step, "page_id long, url string, text string, n_chars long")
