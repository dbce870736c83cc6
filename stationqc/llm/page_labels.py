"""Generate labelled block sequences for training without manual annotation.

Pages with semantic markup provide weak labels. Their paragraphs are also inserted into synthetic layouts, many with
generic or misleading markup, so the classifier learns to rely on text and context when markup is uninformative.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from random import Random

from stationqc.llm.html_blocks import BOILERPLATE, HINTS, KINDS, Block, BlockParser

MAIN, OTHER, UNKNOWN = 1, 0, -1

# Boilerplate templates by kind. {...} placeholders are filled with page text, and [...] is repeated a few times.
_PARTS = {
    "header": (
        "<a href=/>{words}</a>",
        "<h1><a href=/>{words}</a></h1><p>{words}</p>",
        "<h1>{code}</h1><nav><ul>[<li><a href=/>{words}</a>]</ul></nav>",
        "<div>{words}</div>Sign in",
    ),
    "menu": (
        "<ul>[<li><a href=/>{words}</a>]</ul>",
        "<a href=/>Home</a>[ | <a href=/>{words}</a>]",
    ),
    "notice": (
        "<p>We use cookies. {sentence}</p><button>Accept</button>",
        "This site uses cookies. <a href=/>Privacy policy</a>",
        "<p>Subscribe to our newsletter</p>",
    ),
    "advert": (
        "<div>Advertisement</div><a href=/>{sentence}</a>",
        "<p>Sponsored: <a href=/>{sentence}</a></p>",
    ),
    "aside": (
        "<h3>Related articles</h3><ul>[<li><a href=/>{sentence}</a>]</ul>",
        "<h3>{words}</h3>[<p><a href=/>{sentence}</a></p>]",
        "Share this: [<a href=/>{words}</a> ]",
    ),
    "comments": (
        "<h3>Comments</h3>[<div><div>{words} wrote:</div><p>{paragraph}</p><a href=/>Reply</a></div>]",
        "<h2>Reader comments</h2><ol>[<li><b>{words}</b> says:<p>{paragraph}</p></li>]</ol>",
    ),
    "form": (
        "<form>[<label>{words}</label><input>]<button>Send</button></form>",
        "<form><p>{sentence}</p></form>",
    ),
    "footer": (
        "&copy; {words}. All rights reserved.",
        "<p>Copyright {words}</p>[<a href=/>{words}</a> ]",
    ),
    "unseen": (
        "<noscript>{sentence}</noscript>",
        "<div hidden><p>{paragraph}</p></div>",
        "<p hidden>{paragraph}</p>",
    ),
}
_PART_TAGS = {
    "header": "<header>",
    "menu": "<nav>",
    "aside": "<aside>",
    "footer": "<footer>",
}
_BEFORE = ("notice", "header", "menu", "advert", "aside")
_WITHIN = ("advert", "aside", "form", "notice", "unseen")
_TRAILING_PARTS = ("aside", "comments", "form", "advert", "menu", "footer", "notice")
_ARTICLE_WRAPPERS = (
    "<article>",
    "<main>",
    "<main><article><section>",
    "<div class=post>",
    "<div id=content>",
    "<article><div class=entry-content>",
)
_PLAIN_WRAPPERS = ("", "<div>", "<div><div>", "<table><tr><td>")
# Page or article wrappers whose markup looks like boilerplate.
_MISLEADING_WRAPPERS = (
    "<form>",
    "<form><div>",
    "<div class='site {hint}-on'>",
    "<div class=main-{hint}-grid>",
)
_PROSE = (
    "<h2>{words}</h2><p>{paragraph}</p>",
    "<h2>{sentence}</h2><div>{paragraph}</div>",
    "<ul>[<li>{sentence}]</ul>",
    "<ol>[<li>{words}]</ol>",
    "<blockquote><p>{paragraph}</p></blockquote>",
    "<pre>{paragraph}</pre>",
    "<table>[<tr><td>{words}<td>{words}</tr>]</table>",
    "<figure><figcaption>{sentence}</figcaption></figure>",
    "<p>{sentence} <a href=/>{words}</a> {sentence}</p>",
    "{paragraph}",
)
_REMARKS = (
    "<p>{words}</p>",
    "[<p>{code}.</p>]",
    "<h1>{code}</h1>",
    "<p>All rights reserved.</p>",
    "<p>&copy; {words}",
)
_HEADLINES = ("<h1>{sentence}</h1>", "<h1>{words}</h1>", "")
_HARD_NEGATIVES = (
    "[<p>{paragraph}</p>]",
    "[<article><p>{paragraph}</p></article>]",
    "<h1>{words}</h1>",
    "<h1>{code}</h1>",
)


def infer_markup_labels(blocks: Sequence[Block]) -> list[int]:
    """Infer a label for each block from the page's markup."""

    def infer_label(block: Block) -> int:
        boilerplate = block.path & BOILERPLATE
        in_article = block.path & KINDS["article"]
        if (
            in_article
            and boilerplate == KINDS["header"]
            and block.own & KINDS["headline"]
        ):
            return MAIN
        if boilerplate:
            return OTHER
        return MAIN if in_article and block.link_share < 0.5 else UNKNOWN

    return [infer_label(block) for block in blocks]


def generate_synthetic_page(
    paragraphs: Sequence[str], random: Random
) -> tuple[list[Block], list[int]]:
    """Return the blocks and labels of a page with a random layout and text sampled from ``paragraphs``."""
    parser, labels = BlockParser(), []
    semantic_prob = random.choice((0.0, 0.6, 1.0, 1.0))
    misleading_prob = random.choice((0.0, 0.0, 0.5))

    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "code":
            return f"{random.getrandbits(32):x}"
        if match[1] == "hint":
            return HINTS[
                random.choice([kind for kind in HINTS if KINDS[kind] & BOILERPLATE])
            ].split()[0]
        words = random.choice(paragraphs).split()
        count = {
            "words": random.randint(1, 3),
            "sentence": random.randint(4, 16),
            "paragraph": len(words),
        }[match[1]]
        return html.escape(" ".join(words[:count]))

    @contextmanager
    def open_template(template: str) -> Iterator[None]:
        depth = len(parser.open)
        expanded = re.sub(r"\[(.*?)]", lambda m: m[1] * random.randint(1, 6), template)
        parser.feed(re.sub(r"{(\w+)}", fill_placeholder, expanded))
        yield
        while len(parser.open) > depth:
            parser.end_tag(parser.open[-1].tag)

    def add_blocks(template: str, label: int) -> None:
        with open_template(template):
            labels.extend([label] * (len(parser.leaves) - len(labels)))

    def add_part(kind: str, is_semantic: bool) -> None:
        wrapper = "<div>"
        template = random.choice(_PARTS[kind])
        if is_semantic and kind in HINTS:
            hint = f"class={HINTS[kind].split()[0]}"
            wrapper = random.choice(
                (f"<div {hint}>", _PART_TAGS.get(kind, f"<section {hint}>"))
            )
            if random.random() < 0.2:
                wrapper = f"<div {hint}-area>"
            else:
                # Explicitly marked boilerplate may contain anything, including article-like content.
                template = random.choice(
                    (template, "{paragraph}", random.choice(_PROSE), *_HARD_NEGATIVES)
                )
            if template == "{paragraph}" and random.random() < 0.4:
                wrapper = f"<p {hint}>"
        add_blocks(wrapper + template, OTHER)

    def add_parts(
        kinds: Sequence[str], probability: float, in_article: bool = False
    ) -> None:
        for kind in kinds:
            if random.random() < probability:
                # In a semantic article, only markup and links identify boilerplate; its text could be main content.
                add_part(
                    kind,
                    is_semantic_article
                    and in_article
                    and kind != "menu"
                    or random.random() < semantic_prob,
                )

    def add_noise_text() -> None:
        if is_semantic_article and random.random() < 0.35:
            add_blocks(
                "<div>"
                + random.choice(("{sentence}", paragraph, random.choice(_PROSE))),
                OTHER,
            )

    def add_article() -> None:
        wrapper = random.choice(
            _ARTICLE_WRAPPERS if is_semantic_article else _PLAIN_WRAPPERS
        )
        if random.random() < misleading_prob:
            wrapper = wrapper.replace(">", " id={hint}-open>", 1)
        add_noise_text()
        with open_template(sample_misleading_wrapper() + wrapper):
            add_blocks(
                random.choice(
                    _HEADLINES + ("<header><h1>{sentence}</h1>",) * is_semantic_article
                ),
                MAIN,
            )
            for index in range(random.choice((1, 2, 4, 8, 16))):
                use_variant = (index or is_semantic_article) and random.random() < 0.35
                add_blocks(
                    (
                        random.choice(_PROSE + _REMARKS * is_semantic_article)
                        if use_variant
                        else paragraph
                    ),
                    MAIN,
                )
                add_parts(_WITHIN, boilerplate_prob / 12, in_article=True)
            add_parts(
                ("menu", "footer", "comments"), boilerplate_prob / 3, in_article=True
            )
        add_noise_text()

    def sample_misleading_wrapper() -> str:
        return (
            random.choice(_MISLEADING_WRAPPERS)
            if random.random() < misleading_prob
            else ""
        )

    boilerplate_prob = random.choice((0.0, 0.2, 0.4, 0.6, 0.8))
    is_semantic_article = random.random() < semantic_prob
    paragraph = random.choice(("<p>{paragraph}</p>",) * 5 + ("<div>{paragraph}</div>",))
    root_tags = random.choice(
        (
            "",
            "<html><body>",
            "<html><body>",
            "<html><body><div>",
            "<html><body><div><div><div>",
        )
    )
    with open_template(root_tags + sample_misleading_wrapper()):
        add_parts(_BEFORE, boilerplate_prob)
        if random.random() < 0.95:
            add_article()
        add_parts(_TRAILING_PARTS, boilerplate_prob)
    return parser.blocks(), labels
