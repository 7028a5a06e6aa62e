"""Split web pages into text blocks, with what a reader of the markup can tell about each."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that begin and end a line of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td textarea tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as text.
SILENT_TAGS = frozenset("head title script style noscript template svg iframe object".split())
#: Elements that may stand in a page's head.  Any other one ends it, as its end tag may be left out.
HEAD_TAGS = frozenset("base head html link meta noscript script style template title".split())
#: An open element of the second kind ends where one of the first begins.
_CLOSES = {t: frozenset(["p"]) for t in BLOCK_TAGS} | {
    "li": frozenset(["li", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "option": frozenset(["option"]), "body": frozenset(["head", "title"]),
}
#: Elements that such an ending does not reach beyond.
_FENCES = frozenset("article aside body div footer form header html main nav ol section table ul button".split())
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text between two block boundaries, and where it stands."""

    text: str
    features: list[str]
    mark: str | None


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str], str | None]] = []
        self.pieces: list[str] = []
        self.linked = self.silent = 0
        # Counts of the open elements and of what they tell about a block, so that deep nesting costs nothing extra.
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.lines: list[str] = []
        self.marks: list[str] = []

    def end_head(self) -> None:
        if self.tags["head"]:
            self.leave(next(k for k, (t, _, _) in enumerate(self.open) if t == "head"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in BLOCK_TAGS:
            self.cut()
            ends = _CLOSES.get(tag, ())
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in ends:
                    self.leave(k)
                    break
                if self.open[k][0] in _FENCES:
                    break
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        names, mark = [], None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names += _NAME.findall(value.lower())
            elif name == "data-mark":
                mark = value
        self.open.append((tag, names, mark))
        self.silent += tag in SILENT_TAGS
        self.tags[tag] += 1
        self.around.update(self.tells(tag, names))
        if tag in BLOCK_TAGS:
            self.lines.append(tag)
        if mark:
            self.marks.append(mark)

    @staticmethod
    def tells(tag: str, names: list[str]) -> list[str]:
        return [*([f"in:{tag}"] if tag in BLOCK_TAGS and tag != "body" and tag != "html" else []), *(f"name:{n}" for n in names)]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.cut()
        if self.tags[tag]:
            self.leave(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag))

    def leave(self, k: int) -> None:
        for tag, names, mark in self.open[k:]:
            self.silent -= tag in SILENT_TAGS
            self.tags[tag] -= 1
            for told in self.tells(tag, names):
                self.around[told] -= 1
                if not self.around[told]:
                    del self.around[told]
            if tag in BLOCK_TAGS:
                self.lines.pop()
            if mark:
                self.marks.pop()
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        if self.silent and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.silent:
            self.pieces.append(data)
            if self.tags["a"]:
                self.linked += len(data)

    def cut(self) -> None:
        text = " ".join("".join(self.pieces).split()) if self.pieces else ""
        if text:
            self.blocks.append(Block(text, self.describe(text), self.marks[-1] if self.marks else None))
        self.pieces, self.linked = [], 0

    def describe(self, text: str) -> list[str]:
        """Features: enclosing elements and their names, length, links, and how the text ends."""
        found = set(self.around)
        found.add(f"own:{self.lines[-1] if self.lines else ''}")
        size = len(text)
        found.add(f"length:{min(size.bit_length(), 10)}")
        found.add(f"linked:{min(3, 4 * self.linked // size)}")
        found.add(f"end:{'stop' if text[-1] in '.!?…。\"”»' else 'other'}")
        if "©" in text or "|" in text[:200]:
            found.add("sign")
        return sorted(found)


def page_blocks(html: str | None) -> list[Block]:
    """All visible text blocks of a page in order.

    Character references are decoded and white space in a block becomes one
    space.  Broken markup is read as far as it goes; null and empty pages have
    no blocks.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    return parser.blocks


def features_of(blocks: list[Block]) -> Iterator[list[str]]:
    """Features of each block with those of its place in the page."""
    last = len(blocks) - 1
    for k, block in enumerate(blocks):
        yield [*block.features, *(["first"] if k == 0 else []), *(["last"] if k == last else [])]
