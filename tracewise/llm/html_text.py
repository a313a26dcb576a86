"""The main text of HTML pages, by a linear-chain conditional random field.

A page is a sequence of blocks: the pieces of text between tags that start a new
line. The tags and names a block stands in and the look of its text speak for or
against it being part of the article, and neighbouring blocks tend to agree. The
weights of both are learned from labelled pages; Viterbi finds the best labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read
from tracewise.llm.labelled_pages import labelled_page

TRAINING_PAGES = 1500

# Elements that start a new line, by the HTML standard's default style.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul button option""".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head iframe noscript object script select style svg template textarea title".split())
RAW = {"script", "style", "textarea", "title", "iframe"}  # what follows is text until they are closed
# An element of the first kind ends when one of the second kind starts inside it.
ENDED_BY = {"p": BLOCKS - {"label", "button", "option"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
            "head": {"body"}}
ENDING = set().union(*ENDED_BY.values())
SPACE = re.compile(r"\s+")
# A comment, a tag with its name and attributes, or other markup. Markup may be cut off at the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                    r"""|<[a-zA-Z/!?][^>]*+>?""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile("[a-z]+")


# How much less the elements around a block say about it with each step outwards, and how many steps count.
FADING, REACH = 0.5, 10


class Element(NamedTuple):
    """An open element: its marks (tag and names), the innermost block element there, and what it stands in."""

    marks: tuple[str, ...]
    block: str | None
    outer: Element | None


class Block(NamedTuple):
    """A block's text, the innermost element around it, and how much of it is linked."""

    text: str
    element: Element | None
    linked: float


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space collapsed.

    Elements that browsers end by themselves, like a paragraph before a
    heading, end here too. Hidden elements, scripts and comments are left out.
    """
    blocks: list[Block] = []
    tags: list[str] = []
    elements: list[Element] = []
    unclosed: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append(Block(text, elements[-1] if elements else None, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if unclosed["a"] else 0

    def close(last: int) -> None:
        unclosed.subtract(tags[last:])
        del tags[last:], elements[last:]

    while found := MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in BLOCKS:
            end_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if unclosed[name] > 0:
                close(next(at for at in range(len(tags) - 1, -1, -1) if tags[at] == name))
            continue
        if name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html) if name in RAW else at
            continue
        for last in range(len(tags) - 1, -1, -1) if name in ENDING else ():
            if name in ENDED_BY.get(tags[last], ()):
                close(last)
                break
            if tags[last] in BLOCKS:
                break
        if name not in EMPTY:
            named = " ".join(filter(None, chain(*NAMES.findall(attributes)))) if attributes else ""
            outer = elements[-1] if elements else None
            tags.append(name)
            unclosed[name] += 1
            elements.append(Element((f"in:{name}", *(f"named:{w}" for w in dict.fromkeys(WORD.findall(named.lower())))),
                                    name if name in BLOCKS else outer and outer.block, outer))
    add(html[at:])
    end_block()
    return blocks


def surroundings(block: Block) -> Iterator[tuple[tuple[str, ...], float]]:
    """The marks of the elements around a block, the nearest first, and how much they count.

    Names on the outermost elements often tell what else a page has, such as ``has-sidebar``.
    """
    element, weight = block.element, 1.0
    yield (f"inside:{element and element.block}",), weight
    for _ in range(REACH):
        if element is None:
            return
        yield element.marks, weight
        element, weight = element.outer, weight * FADING


def text_features(block: Block) -> tuple[str, ...]:
    """What a block's text looks like."""
    text = block.text
    return ("any", f"length:{min(8, len(text).bit_length())}", f"links:{round(3 * block.linked)}",
            f"ends:{text[-1] in '.!?:…'}", f"starts:{text[0] in '©|»·' or text[0].isdigit()}")


class MainTextModel:
    """Weights of features (for the article against the rest) and of neighbouring labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps
        self.elements: dict[tuple[str, ...], float] = {}

    def score(self, block: Block) -> float:
        """How much speaks for the article; what the marks of an element say is remembered."""
        weight, known = self.weights.get, self.elements
        total = sum(weight(f, 0.0) for f in text_features(block))
        for marks, share in surroundings(block):
            value = known.get(marks)
            if value is None:
                if len(known) > 20_000:
                    known.clear()
                value = known[marks] = sum(weight(f, 0.0) for f in marks)
            total += share * value
        return total

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        (rest_rest, rest_main), (main_rest, main_main) = self.steps.tolist()
        rest, main, back = 0.0, 0.0, []
        for at, score in enumerate(map(self.score, blocks)):
            if at:
                from_main = main + main_rest > rest + rest_rest, main + main_main > rest + rest_main
                rest, main = (max(main + main_rest, rest + rest_rest), max(main + main_main, rest + rest_main))
                back.append(from_main)
            main += score
        label, labels = main > rest, []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return [*([label] if blocks else []), *reversed(labels)]

    def main_text(self, html: str | None) -> str:
        """The blocks of the article, one per line; empty if there is none."""
        blocks = blocks_of(html or "")
        return "\n".join(text for (text, *_), main in zip(blocks, self.labels(blocks)) if main)


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each block is part of the article, and how often labels follow each other."""
    local = np.stack([np.zeros(len(scores)), scores], axis=1)
    ahead, behind = local.copy(), np.zeros_like(local)
    for t in range(1, len(local)):
        ahead[t] += np.logaddexp(*(ahead[t - 1][:, None] + steps))
    for t in range(len(local) - 2, -1, -1):
        behind[t] = np.logaddexp(*(steps + local[t + 1] + behind[t + 1]).T)
    total = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + steps + (local[1:] + behind[1:])[:, None, :] - total)
    return np.exp(ahead + behind - total)[:, 1], pairs.sum(axis=0)


@lru_cache(maxsize=1)
def train_main_text_model(pages: int = TRAINING_PAGES, epochs: int = 12, rate: float = 0.1) -> MainTextModel:
    """Fit the weights to labelled pages by stochastic gradient ascent on their likelihood (AdaGrad)."""
    examples = []
    names: dict[str, int] = {}
    for seed in range(pages):
        html, article = labelled_page(seed)
        blocks = blocks_of(html)
        rows = []
        for block in blocks:
            features = [(f, share) for marks, share in surroundings(block) for f in marks]
            features += [(f, 1.0) for f in text_features(block)]
            rows.append((np.array([names.setdefault(f, len(names)) for f, _ in features]),
                         np.array([share for _, share in features])))
        examples.append((rows, np.array([b.text in article for b in blocks], float)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen, seen_steps = np.full(len(names), 1e-2), np.full((2, 2), 1e-2)
    order = np.random.default_rng(9)
    for _ in range(epochs):
        for at in order.permutation(len(examples)):
            rows, truth = examples[at]
            likely, pairs = _expected(np.array([weights[r] @ share for r, share in rows]), steps)
            slope = -2e-4 * weights
            np.add.at(slope, np.concatenate([r for r, _ in rows]),
                      np.concatenate([share * miss for (_, share), miss in zip(rows, truth - likely)]))
            found = np.zeros((2, 2))
            np.add.at(found, (truth[:-1].astype(int), truth[1:].astype(int)), 1)
            seen += slope ** 2
            seen_steps += (found - pairs) ** 2
            weights += rate * slope / np.sqrt(seen)
            steps += rate * (found - pairs) / np.sqrt(seen_steps)
    return MainTextModel(dict(zip(names, weights.tolist())), steps)


def main_text(spark: SparkSession, html_col: str, model: MainTextModel | None = None):
    """A column with the main text of each page. Null and empty pages give an empty text."""
    shared = spark.sparkContext.broadcast(model or train_main_text_model())
    bound_batches(spark)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([shared.value.main_text(page) for page in pages.to_pylist()], pa.string())

    return extract(F.col(html_col))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    pages = read(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text(spark, "html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
