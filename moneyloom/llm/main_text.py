"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of text blocks.  The field weighs each block's features
(enclosing elements, their class names, length, links) and whether neighbouring
blocks belong together, and Viterbi decoding finds the best labelling of the
whole page.  It is trained on labelled pages that :func:`labelled_pages` lays
out in many ways.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from moneyloom.llm import tables as T
from moneyloom.llm.page_blocks import Block, features_of, page_blocks
from moneyloom.sources.tables import read_table

TRAINING_PAGES = 400
EPOCHS = 8

#: Ways to enclose the main text, and names of the parts around it, as pages commonly write them.
MAIN = (
    "article", "article", "main", 'div class="content"', 'div id="article-body"', 'section class="post"', 'div class="entry-content"',
    'div class="story text"', 'div role="main"', "section", "div",
)
LINK_LISTS = (
    "nav", 'ul class="menu"', 'div class="breadcrumb"', 'div class="related"', 'aside class="sidebar"', 'div class="tags"', 'div class="share social"',
    'ol class="pagination"', 'div id="navigation"', 'section class="recommended more"',
)
SHORT_PARTS = (
    "header", 'div class="ad"', 'div class="ads banner"', 'div class="advert sponsored"', 'div class="promo newsletter"', 'div class="cookie notice"',
    'div id="consent" class="popup"', "aside", 'div class="sidebar widget"', 'div class="alert message"', 'div class="subscribe signup"', 'div class="caption credit"',
)
COMMENTS = ('div class="comments"', 'section id="comments"', 'ol class="comment list"', 'div class="reader reviews discussion"', 'div id="disqus" class="thread replies"')
FOOTERS = ("footer", "footer", 'div class="footer"', 'div id="copyright" class="legal"')


def labelled_pages(pages: int = TRAINING_PAGES, seed: int = 41) -> Iterator[str]:
    """Made-up pages for training; the attribute ``data-mark`` says ``main`` or ``other`` for the text inside."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choices("aeiounrstlkm", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))

    def sentences(low: int, high: int) -> str:
        return " ".join(words(2, 18).capitalize() + draw.choice("....!?") for _ in range(draw.randint(low, high)))

    def part(element: str, inner: str, mark: str = "other") -> str:
        return f'<{element} data-mark="{mark}">{inner}</{element.split()[0]}>'

    def links(element: str) -> str:
        item = draw.choice(("li", "li", "p", "div", "span"))
        return part(element, "".join(f'<{item}><a href="/x">{words(1, 6)}</a></{item}>' for _ in range(draw.randint(2, 9))))

    def around() -> str:
        kind = draw.random()
        if kind < 0.45:
            return links(draw.choice(LINK_LISTS))
        if kind < 0.9:
            return part(draw.choice(SHORT_PARTS), f"<p>{sentences(1, 3)}</p>" if draw.random() < 0.4 else sentences(1, 4))
        return part("form", f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>")

    def body() -> str:
        paragraphs = []
        for _ in range(draw.randint(1, 12)):
            kind = draw.random()
            text = sentences(1, 8) if kind < 0.75 else words(1, 40)
            tag = "p" if kind < 0.85 else draw.choice(("h2", "h3", "li", "blockquote", "pre", "td", "div"))
            paragraphs.append(f"<{tag}>{text}</{tag}>")
            if draw.random() < 0.08:
                paragraphs.append(around())
        title = f"<h1>{words(2, 12)}</h1>" if draw.random() < 0.85 else ""
        return title + "".join(paragraphs)

    for _ in range(pages):
        comments = part(draw.choice(COMMENTS), "".join(f"<{t}>{sentences(1, 5)}</{t}>" for t in draw.choices(("p", "div", "li"), k=draw.randint(1, 6))))
        inside = draw.random() < 0.3
        main = part(draw.choice(MAIN), body() + (comments if inside else ""), "main")
        after = comments if not inside and draw.random() < 0.4 else ""
        foot = part(draw.choice(FOOTERS), f"&copy; {words(1, 4)} {sentences(0, 2)}") if draw.random() < 0.9 else ""
        yield "<body>" + "".join(around() for _ in range(draw.randint(0, 4))) + main + after + "".join(around() for _ in range(draw.randint(0, 2))) + foot


@dataclass
class ChainField:
    """Feature weights of the labels 0 (other) and 1 (main), and weights of neighbouring labels."""

    weights: dict[str, tuple[float, float]]
    follows: tuple[tuple[float, float], tuple[float, float]]

    @classmethod
    def fit(cls, pages: list[tuple[list[list[str]], list[int]]], epochs: int = EPOCHS, rate: float = 0.2, seed: int = 2) -> ChainField:
        """Climb the likelihood of the labelled pages, one page at a time."""
        index = {f: k for k, f in enumerate(sorted({f for blocks, _ in pages for block in blocks for f in block}))}
        coded = [([np.array([index[f] for f in block]) for block in blocks], np.array(labels)) for blocks, labels in pages if blocks]
        weights, follows = np.zeros((len(index), 2)), np.zeros((2, 2))
        draw = random.Random(seed)
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            draw.shuffle(coded)
            for blocks, labels in coded:
                single, pairs = _expected(np.array([weights[b].sum(axis=0) for b in blocks]), follows)
                single[np.arange(len(labels)), labels] -= 1
                for block, slope in zip(blocks, single, strict=True):
                    weights[block] -= step * slope
                np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
                follows -= step * pairs
                weights *= 1 - 1e-4 * step
        return cls({f: (float(weights[k, 0]), float(weights[k, 1])) for f, k in index.items()}, tuple(map(tuple, follows.tolist())))

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The most likely labels of a page (Viterbi)."""
        known, ((f00, f01), (f10, f11)) = self.weights.get, self.follows
        a = b = 0.0
        back = []
        for block in blocks:
            own = [w for w in map(known, block) if w]
            from_a, from_b = a + f00 >= b + f10, a + f01 >= b + f11
            back.append((0 if from_a else 1, 0 if from_b else 1))
            a, b = (a + f00 if from_a else b + f10) + sum(w[0] for w in own), (a + f01 if from_b else b + f11) + sum(w[1] for w in own)
        label, out = int(b > a), []
        for before in reversed(back):
            out.append(label)
            label = before[label]
        return out[::-1]


def _expected(scores: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each block's label and summed ones of neighbouring labels (forward-backward)."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for k in range(1, n):
        ahead[k] = scores[k] + np.logaddexp(ahead[k - 1, 0] + follows[0], ahead[k - 1, 1] + follows[1])
    for k in range(n - 2, -1, -1):
        onward = scores[k + 1] + behind[k + 1]
        behind[k] = np.logaddexp(follows[:, 0] + onward[0], follows[:, 1] + onward[1])
    total = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + follows + (scores[1:] + behind[1:])[:, None, :] - total
    return np.exp(ahead + behind - total), np.exp(pairs).sum(axis=0)


@lru_cache(maxsize=1)
def trained_field() -> ChainField:
    """The field trained on :func:`labelled_pages`."""
    pages = []
    for html in labelled_pages():
        blocks = page_blocks(html)
        pages.append((list(features_of(blocks)), [int(b.mark == "main") for b in blocks]))
    return ChainField.fit(pages)


def main_blocks(html: str | None, field: ChainField) -> list[Block]:
    blocks = page_blocks(html)
    return [b for b, label in zip(blocks, field.decode(list(features_of(blocks))), strict=True) if label]


def extract_main_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, its blocks joined by empty lines.

    Pages without main text, null and empty pages give an empty text.  An input
    column ``text`` is replaced.
    """
    pages = T.without(pages, ["text"])
    shared = pages.sparkSession.sparkContext.broadcast(field or trained_field())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(b.text for b in main_blocks(html, shared.value)) for html in batch.column("html").to_pylist()]
            kept = [k for k, name in enumerate(batch.schema.names) if name != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(texts, pa.string())], names=[*(batch.schema.names[k] for k in kept), "text"])

    fields = [f for f in pages.schema.fields if f.name != "html"]
    return pages.mapInArrow(extract, ST.StructType([*fields, ST.StructField("text", ST.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
