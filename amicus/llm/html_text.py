"""Main text of web pages by a linear-chain conditional random field over the page's leaf blocks.

A page is cut into leaf blocks: the text between two borders of block elements. Each block has
features of its ancestors (tag names and the words in their class, id and role) and of its text
(length, share inside links, sentence marks). The chain has two labels, main text or not; weights
are trained by maximum likelihood on labelled pages, and a page is labelled as a whole by Viterbi.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from amicus.llm.html_samples import labelled_pages

# Formulas are part of the line they stand in.
MATH = frozenset(
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded"
    " mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder"
    " munderover none semantics".split()
)
# Elements that stand inside a line of text; every other element starts and ends a block.
INLINE = MATH | frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr br".split()
)
# Elements without content, and elements whose content is no text of the page. Annotations are a
# formula's source, which is never shown beside it.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template textarea title iframe select head annotation annotation-xml".split())
# Elements whose content is raw: only their own end tag ends it.
RAW = frozenset("script style textarea title iframe".split())

# A quote opens a value only right after an equals sign; any other is a part of a name or value.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>",
    re.S,
)
_UNCLOSED = re.compile(r"<!--.*|<!\[CDATA\[(.*)", re.S)
# A block is known by so many of the elements around it, the innermost ones.
DEPTH = 128
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...] = field(default=())


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = ["<" + tag]
    if attributes:
        for match in _NAMED.finditer(attributes):
            found += [w.lower() for w in _WORD.findall(match[1] or match[2] or match[3] or "")]
    return tuple(found)


def leaf_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, references decoded and white space turned into one space."""
    blocks: list[Block] = []
    stack: list[_Open] = []
    still_open: Counter[str] = Counter()
    pieces: list[str] = []
    linked = hidden = links = 0
    at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(n for x in stack[-DEPTH:] for n in x.names), linked))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0

    def pop_to(depth: int) -> None:
        nonlocal hidden, links
        for x in stack[depth:]:
            hidden -= x.tag in HIDDEN
            links -= x.tag == "a"
            still_open[x.tag] -= 1
        del stack[depth:]

    def innermost(tag: str) -> int | None:
        """Place of the element that an end tag closes; one inside a line closes none around a block."""
        if still_open[tag]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    return i
                if tag in INLINE and stack[i].tag not in INLINE:
                    return None
        return None

    last = page.rfind(">") + 1  # no tag ends after it
    while match := _TAG.search(page, at, last):
        if match[2] is None and match.end() == last and match[0].startswith(("<!--", "<![CDATA[")) and not match[0].endswith(("-->", "]]>")):
            break
        add(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            if match[0].startswith("<![CDATA["):
                add(html.escape(match[0][9:-3]))
            continue
        tag = match[2].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            close_block()
        if match[1]:
            if (depth := innermost(tag)) is not None:
                pop_to(depth)
            continue
        if tag in EMPTY:
            continue
        if tag not in INLINE:  # a paragraph or list item that is still open ends here
            if tag == "body" and still_open["head"]:
                pop_to(next((i for i, x in enumerate(stack) if x.tag == "head"), len(stack)))
            ends = {"li": ("li", ("ul", "ol", "menu"))}.get(tag, ("p", ("article", "div", "section", "td", "li")))
            for i in range(len(stack) - 1, -1, -1) if still_open[ends[0]] else ():
                if stack[i].tag == ends[0]:
                    pop_to(i)
                if i >= len(stack) or stack[i].tag in ends[1]:
                    break
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if not match[3].endswith("/") or (tag in INLINE and tag not in MATH) or tag in ("div", "p", "section", "article"):
            stack.append(_Open(tag, _names(tag, match[3])))
            still_open[tag] += 1
            hidden += tag in HIDDEN
            links += tag == "a"
    rest = _UNCLOSED.search(page, at)
    add(page[at : rest.start()] if rest else page[at:])
    if rest and rest[1]:
        add(html.escape(rest[1]))
    close_block()
    return blocks


def _text_features(block: Block) -> list[str]:
    n = len(block.text)
    share = block.linked / n
    return [
        "bias",
        f"length {min(n.bit_length(), 10)}",
        "links " + ("none" if share == 0 else "some" if share < 0.5 else "most"),
        "sentence" if block.text[-1] in ".!?…。" else "no sentence",
        "rights" if "©" in block.text else "no rights",
    ]


@dataclass
class PageModel:
    """Weights of every feature for the two labels (0: other text, 1: main text) and label pairs."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray
    paths: dict[tuple[str, ...], np.ndarray] = field(default_factory=dict)

    def emissions(self, blocks: list[Block]) -> np.ndarray:
        """Scores of both labels for each block; those of an ancestor path are remembered."""
        none = np.zeros(2)
        out = np.empty((len(blocks), 2))
        for i, block in enumerate(blocks):
            score = self.paths.get(block.path)
            if score is None:
                if len(self.paths) > 50_000:
                    self.paths.clear()
                score = sum((self.weights.get(x, none) for x in set(block.path)), np.zeros(2))
                self.paths[block.path] = score
            out[i] = sum((self.weights.get(x, none) for x in _text_features(block)), score)
        return out

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most probable labelling of the whole chain, by Viterbi."""
        if not blocks:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        scores = self.emissions(blocks).tolist()
        a, b = scores[0]
        came = []
        for x, y in scores[1:]:
            came.append((b + s10 > a + s00, b + s11 > a + s01))
            a, b = max(a + s00, b + s10) + x, max(a + s01, b + s11) + y
        label = b > a
        labels = [label]
        for from_zero, from_one in reversed(came):
            label = from_one if label else from_zero
            labels.append(label)
        return labels[::-1]


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return (np.log(np.exp(scores - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def train_page_model(pages, epochs: int = 8, rate: float = 0.2, decay: float = 1e-3, seed: int = 3) -> PageModel:
    """Maximum likelihood by stochastic gradient steps; ``pages`` are (html, main block texts)."""
    model = PageModel({}, np.zeros((2, 2)))
    chains = []
    for page, main in pages:
        blocks = leaf_blocks(page)
        if blocks:
            features = [sorted({*b.path, *_text_features(b)}) for b in blocks]
            chains.append((features, np.array([int(b.text in main) for b in blocks])))
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(chains)):
            features, truth = chains[i]
            w = model.weights
            score = np.array([sum(w.setdefault(x, np.zeros(2)) for x in row) for row in features])
            n = len(score)
            ahead, back = np.empty((n, 2)), np.zeros((n, 2))
            ahead[0] = score[0]
            for t in range(1, n):
                ahead[t] = score[t] + _log_sum(ahead[t - 1][:, None] + model.steps, 0)
            for t in range(n - 2, -1, -1):
                back[t] = _log_sum(model.steps + score[t + 1] + back[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            gap = -np.exp(ahead + back - total)
            gap[np.arange(n), truth] += 1
            for row, change in zip(features, gap, strict=True):
                for x in row:
                    w[x] += step * (change - decay * w[x])
            for t in range(1, n):
                pair = ahead[t - 1][:, None] + model.steps + score[t] + back[t] - total
                model.steps -= step * np.exp(pair) / n
                model.steps[truth[t - 1], truth[t]] += step / n
    return model


def extract(page: str | None, model: PageModel) -> str:
    """Main text of one page: its main blocks in page order, joined by one space."""
    blocks = leaf_blocks(page or "")
    kept = model.main_blocks(blocks)
    return " ".join(b.text for b, main in zip(blocks, kept, strict=True) if main)


def main_text(spark, page: Column, model: PageModel | None = None) -> Column:
    """A string column with each page's main text; '' for null, empty and boilerplate-only pages."""
    shared = spark.sparkContext.broadcast(model or train_page_model(labelled_pages()))

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array((extract(x.as_py(), shared.value) for x in column), pa.string())

    return extracted(page)
