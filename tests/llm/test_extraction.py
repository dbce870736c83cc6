"""Tests for leaf block parsing, LSTM gradients and main text extraction across synthetic page layouts."""

import html
import re

import numpy as np
import pytest

from stationqc.llm.extraction import (
    WINDOW_BLOCKS,
    fit_block_labeller,
    extract_main_text,
    build_training_windows,
)
from stationqc.llm.html_blocks import KINDS, vectorize_blocks, parse_leaf_blocks
from stationqc.llm.lstm import Network, compute_gradients, compute_logits, init_network
from stationqc.llm.queries import page_texts
from stationqc.sources.tables import read_table
from tests.building import make_df, tuples
from tests.llm.corpus import with_conflicting_columns

STORY = [
    "Bridge reopens after two years",
    "Traffic crossed the gorge again on Monday, when workers took down the last of the barriers & signs.",
    "It was late.",
    "The repairs cost twice as much as planned, because engineers found rust deep inside both of the main cables.",
]
BODY = f"<h1>{STORY[0]}</h1>" + "".join(
    f"<p>{html.escape(text)}</p>" for text in STORY[1:]
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/s'>Sport</a><li><a href='/w'>Weather</a></ul>"
COMMENT_HTML = "<p>I drove over it this morning and I must say that the view has not improved in the slightest.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "classes": f"<div class='cookie-notice'>{COMMENT_HTML}</div><div id=menu>{LINKS}</div><div class='post-body'>{BODY}</div>"
    f"<div class=sidebar><h2>About</h2>{COMMENT_HTML}</div><div id=comments><div class=comment>{COMMENT_HTML}</div></div>",
    "inside": f"<article>{BODY.replace('<p>It', '<div class=ad>Buy a boat today.</div><p>It')}"
    f"<form><label>Mail</label><button>Go</button></form><section class=comments>{COMMENT_HTML * 3}</section></article>",
    "nameless": f"<div>{LINKS}</div><div>{BODY}</div><div>&copy; 2020 Daily. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><h3>Related</h3>{LINKS}</table>",
    "beside": f"<div>{COMMENT_HTML}</div><article>{BODY}</article><div>{COMMENT_HTML}</div>",
    "bare": BODY,
    "icons": f"<svg><title/><style /></svg><nav>{LINKS}</nav><article>{BODY}</article>",
    "busy thread": f"<article>{BODY}</article><div id=all-replies>"
    + f"<article class=reply>{COMMENT_HTML}</article>" * 40,
    **{
        name: f"<nav>{LINKS}</nav><article class='post {name}'>{BODY}</article><div id=comments>{COMMENT_HTML * 9}</div>"
        for name in (
            "category-legal",
            "tag-social-media",
            "tag-cookies",
            "comments-open",
            "sponsored",
        )
    },
}
WRAPPERS = [
    "<div class='content-sidebar-wrap'>",
    "<div class='page fixed-header'>",
    "<form method=post>",
]


def make_pages(spark, sources):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", enumerate(sources))
    )


def extract_texts(pages, labeller):
    return [
        text for _, text in tuples(pages.select("page_id", extract_main_text(labeller)))
    ]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(
        with_conflicting_columns(read_table(spark, sample_dir, "pages"))
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;",
            ["ab c d", "<e> &amp; é"],
        ),
        (
            "<title>t</title><script>s='</p>'</SCRIPT ><style>p{}</style><!-- <p>c --><?x?>a",
            ["a"],
        ),
        ("<div title='a>b'>1 < 2</span></div></div>3<hr>4", ["1 < 2", "3", "4"]),
        ("a<a href='cut", ["a"]),
        ("a<script>never closed <p>b", ["a"]),
        ("a &#" + "9" * 5000 + ";<", ["a �"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(source, expected):
    assert [block.text for block in parse_leaf_blocks(source)] == expected


def test_block_paths_respect_implicit_end_tags_and_class_hints():
    first, second, third = parse_leaf_blocks(
        "<div class='has-sidebar'><p class=ad><a href=x>ab</a>cd<p>e<ul><li>f"
    )
    assert (first.own, first.link_share) == (KINDS["paragraph"] | KINDS["advert"], 0.5)
    assert second.path == KINDS["box"] | KINDS["paragraph"]
    assert third.path == KINDS["box"] | KINDS["list"] | KINDS["item"]


@pytest.fixture
def small_network():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(np.float64) for param in init_network(3, 4, 2, rng))
    )
    return network, rng.normal(size=(7, 3)), np.array([0, 2, 2, 7])


def test_gradients_match_finite_differences(small_network):
    network, features, offsets = small_network
    labels = np.array([1, 0, 0, -1, 1, 1, 0])

    def compute_loss():
        logits = compute_logits(network, features, offsets)
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    for param, gradient in zip(
        network, compute_gradients(network, features, offsets, labels)
    ):
        for index in np.ndindex(param.shape):
            baseline_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_context_is_bidirectional_and_isolated_per_sequence(small_network):
    network, features, offsets = small_network
    baseline_logits = compute_logits(network, features, offsets)
    for endpoint in (2, 6):
        changed = (
            compute_logits(
                network, features + 3 * (np.arange(7) == endpoint)[:, None], offsets
            )
            != baseline_logits
        )
        assert list(changed) == [False] * 2 + [True] * 5


def test_logits_match_reference_bidirectional_lstm(small_network):
    network, features, offsets = small_network

    def iter_hidden_states(direction, inputs):
        hidden = cell = np.zeros(2)
        for x in inputs:
            gate_inputs = (
                x @ network.input_gates[direction]
                + hidden @ network.state_gates[direction]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                gate_inputs + network.gate_bias[direction, 0], 4
            )
            cell = cell / (1 + np.exp(-forget_gate)) + np.tanh(candidate) / (
                1 + np.exp(-input_gate)
            )
            yield (hidden := np.tanh(cell) / (1 + np.exp(-output_gate)))

    expected = [
        np.concatenate(activations) @ network.output + network.output_bias[0]
        for dense in np.split(
            np.maximum(features @ network.dense + network.dense_bias, 0), offsets[1:-1]
        )
        for activations in zip(
            dense,
            iter_hidden_states(0, dense),
            list(iter_hidden_states(1, dense[::-1]))[::-1],
        )
    ]
    assert compute_logits(network, features, offsets) == pytest.approx(expected)


def test_training_windows_cover_every_block_of_long_page():
    blocks = parse_leaf_blocks("".join(f"<p>word{i}" for i in range(1000)))
    vectors, labels = zip(*build_training_windows(blocks, [0, 1] * 500))
    assert (
        np.array_equal(np.vstack(vectors), vectorize_blocks(blocks))
        and np.hstack(labels).tolist() == [0, 1] * 500
    )
    assert max(map(len, labels)) <= WINDOW_BLOCKS


def test_blocks_with_zero_logits_are_excluded(spark, labeller):
    zero_network = Network(*map(np.zeros_like, labeller))
    assert extract_texts(make_pages(spark, [BODY]), zero_network) == [""]


def test_rows_with_duplicate_or_null_ids_are_extracted_independently(spark, tmp_path):
    rows = [
        (page_id, "url", f"<article>{BODY * count}</article>")
        for page_id in (None, 1)
        for count in (1, 1, 2)
    ]
    make_df(spark, "page_id bigint, url string, html string", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        (page_id, "\n\n".join(STORY * count))
        for page_id in (None, 1)
        for count in (1, 1, 2)
    ]
    assert tuples(page_texts(spark, str(tmp_path)), "page_id", "text") == expected


@pytest.mark.parametrize("wrapper", ["", *WRAPPERS, "".join(WRAPPERS)])
def test_extracts_main_text_from_every_layout(spark, labeller, wrapper):
    sources = (
        f"<html><body>{wrapper}{body}</body></html>" for body in LAYOUTS.values()
    )
    extracted = extract_texts(make_pages(spark, sources), labeller)
    assert dict(zip(LAYOUTS, extracted)) == dict.fromkeys(LAYOUTS, "\n\n".join(STORY))


def test_empty_duplicate_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{BODY * 4000}</article><footer>{COMMENT_HTML}</footer>"
    extracted = extract_texts(
        make_pages(spark, [None, "", f"<nav>{LINKS}</nav>", long_page, long_page]),
        labeller,
    )
    assert extracted == ["", "", "", *["\n\n".join(STORY * 4000)] * 2]


@pytest.mark.parametrize("sources", [[], [None, "", None]], ids=len)
def test_labeller_trains_without_usable_pages(spark, sources):
    model = fit_block_labeller(make_pages(spark, sources), updates=100)
    assert extract_texts(make_pages(spark, sources), model) == [""] * len(sources)
    assert extract_texts(make_pages(spark, [LAYOUTS["semantic"]]), model) == [
        "\n\n".join(STORY)
    ]


def test_extracts_articles_from_sample_pages(spark, seasons_dir):
    def extract_article_text(source):
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    result_pdf = (
        page_texts(spark, seasons_dir)
        .join(read_table(spark, seasons_dir, "pages"), ["page_id", "url"])
        .toPandas()
    )
    assert list(result_pdf["n_chars"]) == list(result_pdf["text"].str.len())
    assert (
        result_pdf["text"] == result_pdf["html"].map(extract_article_text)
    ).mean() > 0.999
