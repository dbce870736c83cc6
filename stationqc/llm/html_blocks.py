"""Parse HTML, including malformed markup, into leaf text blocks and extract a feature vector for each block."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationqc.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Element kinds tracked in a tag path, mapped to their tags. All other tags are treated as inline.
ELEMENTS = {
    "article": "article main",
    "aside": "aside dialog",
    "box": "body center details div hgroup html section",
    "cell": "caption td th",
    "control": "button label legend option select",
    "figure": "figcaption figure",
    "footer": "address footer",
    "form": "fieldset form",
    "header": "header",
    "heading": "h2 h3 h4 h5 h6 summary",
    "headline": "h1",
    "item": "dd dt li",
    "list": "dl ol ul",
    "menu": "menu nav",
    "paragraph": "p",
    "quote": "blockquote pre",
    "rule": "hr",
    "table": "table tbody tfoot thead tr",
    "unseen": "audio canvas iframe noscript object svg template video",
}
# Keywords in class, id and role attributes, grouped by the page section they suggest.
HINTS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "article": "article entry post story",
    "aside": "aside complementary recommended related share sharing side sidebar social tags teaser widget",
    "comments": "comment comments discussion replies reply",
    "content": "content main",
    "footer": "contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
}
KINDS = {kind: 1 << bit for bit, kind in enumerate(sorted({*ELEMENTS, *HINTS}))}
BOILERPLATE = sum(
    KINDS[kind]
    for kind in "advert aside comments control footer form header menu notice unseen".split()
)
WORD_BUCKETS = 96
VECTOR_SIZE = 3 * len(KINDS) + 6 + WORD_BUCKETS

_TAG_KINDS = {
    tag: KINDS[kind] for kind, tags in ELEMENTS.items() for tag in tags.split()
}
_HINT_KINDS = {
    word: KINDS[kind] for kind, words in HINTS.items() for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = (
    KINDS["item"] | KINDS["cell"] | KINDS["heading"] | KINDS["headline"]
)
_PROSE = KINDS["article"] | KINDS["content"]
_ADVERT_OR_HIDDEN = KINDS["advert"] | KINDS["unseen"]

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>])(?![^>]*+(?<=/)>).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>?
           | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Skip classes such as "has-sidebar" and "tag-cookies": they describe an element's contents or topic, not its role.
_HINT_WORD = re.compile(r"\b(?:has|no|with|category|tag)[-_]\S*+|([a-z]++)")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A run of text between block-level tags. ``path``, ``wrappers`` and ``own`` are bitmasks of :data:`KINDS`.

    An ancestor that looks like boilerplate but contains the page's main content, such as a page-wide form or a
    ``content-sidebar-wrap``, is recorded in ``wrappers`` instead of ``path``.
    """

    text: str
    path: int
    wrappers: int
    own: int
    depth: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    own: int
    part: int


@dataclass
class _BoilerplateCandidate:
    """An element that looks like boilerplate, with its weighted text length excluding nested candidates."""

    parent: int
    kinds: int
    is_certain: bool
    prose: float = 0.0
    has_headline: bool = False

    def add(self, length: float, element: _Element) -> None:
        self.prose += length * (4 if element.path & _PROSE else 1)
        self.has_headline |= element.tag == "h1"

    def weight(self) -> float:
        return 0.0 if self.is_certain else self.prose * (3 if self.has_headline else 1)


def _hinted_kinds(attributes: str) -> tuple[int, int]:
    """Return bitmasks of all hinted kinds and of those set explicitly, by a value's first word or a hidden marker."""
    kinds = explicit_kinds = 0
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            explicit_kinds |= _HINT_KINDS.get(value.strip("\"' ").partition(" ")[0], 0)
            for token in value.split():
                token_kinds = sum(
                    {_HINT_KINDS.get(word, 0) for word in _HINT_WORD.findall(token)}
                )
                # Boilerplate hints take precedence: "post-comments" is a comment section, not a post.
                kinds |= token_kinds & BOILERPLATE or token_kinds
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            explicit_kinds |= KINDS["unseen"]
    return kinds | explicit_kinds, explicit_kinds


class BlockParser:
    """Lenient HTML parser that tracks open elements, infers omitted end tags and ignores unmatched ones."""

    def __init__(self) -> None:
        self.leaves: list[tuple[str, _Element, int, float]] = []
        self.open = [_Element("", 0, 0, 0)]
        self.parts = [_BoilerplateCandidate(0, 0, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_length = False, 0

    def feed(self, source: str) -> None:
        """Parse ``source``, continuing from the current state, and flush the final block."""
        position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self.add_text(source[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self.end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self.start_tag(markup["tag"].lower(), markup["attributes"])
        self.add_text(source[position:])
        self.end_block()

    def blocks(self) -> list[Block]:
        """Return all blocks parsed so far."""
        wrapper_indices = set()
        index = max(range(len(self.parts)), key=lambda i: self.parts[i].weight())
        while index:
            wrapper_indices.add(index)
            index = self.parts[index].parent
        boilerplate, wrappers = [0], [0]
        for index, candidate in enumerate(self.parts[1:], start=1):
            boilerplate.append(
                0
                if index in wrapper_indices
                else boilerplate[candidate.parent] | candidate.kinds
            )
            wrappers.append(
                wrappers[candidate.parent]
                | (candidate.kinds if index in wrapper_indices else 0)
            )
        return [
            Block(
                text,
                path | boilerplate[part],
                wrappers[part],
                own & (path | boilerplate[part]),
                depth,
                link_density,
            )
            for text, (_, path, own, part), depth, link_density in self.leaves
        ]

    def add_text(self, text: str) -> None:
        self.pieces.append(
            html.unescape(_OVERLONG_CHAR_REF.sub("�", text)) if "&" in text else text
        )
        self.link_length += self.in_link * len(self.pieces[-1])

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.open[-1]
            link_density = min(1.0, self.link_length / len(text))
            self.leaves.append((text, element, len(self.open), link_density))
            self.parts[element.part].add(len(text) * (1 - link_density), element)
            self.in_link = False
        self.pieces, self.link_length = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        kind = _TAG_KINDS.get(tag, 0)
        hints, explicit_kinds = (
            _hinted_kinds(attributes)
            if attributes and tag not in ("html", "body")
            else (0, 0)
        )
        if (
            tag in _VOID_TAGS
            or not (kind or hints & _ADVERT_OR_HIDDEN)
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        self.end_block()
        if kind and self.open[-1].tag == "p":
            self.end_tag("p")
        if kind & self.open[-1].own & _CLOSED_BY_SIBLING:
            self.end_tag(self.open[-1].tag)
        own, (_, path, _, part) = kind | hints, self.open[-1]
        if own & BOILERPLATE:
            is_certain = self.parts[part].is_certain or bool(
                (kind & ~KINDS["form"] | explicit_kinds) & BOILERPLATE
            )
            self.parts.append(
                _BoilerplateCandidate(part, own & BOILERPLATE, is_certain)
            )
            part = len(self.parts) - 1
        self.open.append(_Element(tag, path | own & ~BOILERPLATE, own, part))
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if count := self.open_tags[tag]:
            self.end_block()
            while self.open_tags[tag] == count:
                self.open_tags[self.open.pop().tag] -= 1


def parse_leaf_blocks(page: str | None) -> list[Block]:
    """Return the page's blocks in order, decoding entities and collapsing whitespace and ``<br>`` to one space.

    Comments, scripts, styles, the title and a tag truncated at the end of the page produce no text.
    """
    parser = BlockParser()
    parser.feed(page or "")
    return parser.blocks()


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature vector per block: path, wrapper and element flags, six shape features and hashed words."""
    if not blocks:
        return np.zeros((0, VECTOR_SIZE), np.float32)
    texts, paths, wrappers, own_kinds, depths, link_densities = zip(*blocks)
    words = TokenizedTexts(pa.array(texts), NOT_ALPHANUMERIC).hashes()
    flat_indices = words.owners * WORD_BUCKETS + (words.values % WORD_BUCKETS).astype(
        np.int64
    )
    present = (
        np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
            len(blocks), WORD_BUCKETS
        )
        > 0
    )
    features = [
        *(
            np.array(masks)[:, None] & list(KINDS.values()) > 0
            for masks in (paths, wrappers, own_kinds)
        ),
        np.minimum(depths, 10) / 10,
        link_densities,
        np.log1p(np.minimum(words.counts, 200)) / 3,
        words.counts <= 3,
        words.counts >= 25,
        [text[-1] in ".!?" for text in texts],
        # Keep each word's weight small regardless of frequency: its bucket may collide with that of "Advertisement".
        present / (present.sum(axis=1, keepdims=True) + 6),
    ]
    return np.column_stack(features).astype(np.float32)
