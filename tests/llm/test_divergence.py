"""Tests for the term index and source audit against a pure-Python reference. All texts are synthetic."""

import re
import tracemalloc
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm.batches import deserialize_batch
from stationqc.llm.divergence import audit_sources, smoothed_probabilities
from stationqc.llm.term_index import PostingsBuffer, merge_pages, term_frequencies
from tests.building import make_df, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    prose,
    with_conflicting_columns,
)

SCHEMA = "lang string, source string, text string"


def terms_of(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_audit(rows, min_documents=3, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for lang, source, text in rows:
        term_counts[lang or ""][source or ""].update(terms_of(text))
        doc_freqs[lang or ""].update(set(terms_of(text)))

    def laplace_smooth(counter, vocab):
        total = sum(counter[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counter[term] + 1) // total for term in vocab}

    for lang, sources in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_probs = laplace_smooth(sum(sources.values(), Counter()), vocab)
        source_probs = {
            source: laplace_smooth(counter, vocab)
            for source, counter in sources.items()
        }
        for source, p in source_probs.items():
            pair_scores = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for name, q in source_probs.items()
                if name != source
            }
            term_scores = {
                t: (p[t] - lang_probs[t]) ** 2 // lang_probs[t]
                for t in vocab
                if sources[source][t] and p[t] > lang_probs[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += [
                    (lang, source, part, item, value, rank)
                    for rank, (item, value) in enumerate(ranked, 1)
                ]
    return sorted(report)


def make_corpus(seed, documents, sources):
    rng = Random(seed)
    source_names = ["hot"] * (sources // 2) + [f"site {i}" for i in range(sources)]
    langs = rng.choices(["en", "de", "el"], k=documents)
    return [
        (lang, rng.choice(source_names), prose(rng, rng.randrange(60), lang))
        for lang in langs
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 3000, "slice_postings": 200}],
    ids=["one run", "many runs"],
)
def test_audit_matches_reference(spark, spark_at_scale, sizes):
    rows = make_corpus(1, documents=500, sources=12)
    docs = make_df(spark_at_scale if sizes else spark, SCHEMA, rows).repartition(3)
    assert tuples(audit_sources(docs, top_terms=15, **sizes)) == reference_audit(
        rows, top_terms=15
    )


def test_audit_handles_edge_case_rows(spark):
    rows = [
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in ((None, None), ("", "a"), (None, ""))
    ]
    rows += [
        ("mute", source, text)
        for source, text in (("a", "once"), ("b", None), ("c", "12 34"))
    ]
    rows += [("alone", "a", "Word")] * 3 + [
        ("", "silent", None),
        ("nul\x00", "a\x00", "x y"),
    ] * 3
    rows += [("ties", "a", "z é ～ 😀 É")] * 3 + [
        ("ties", source, "filler " * 9) for source in ("😀", "～", "Z")
    ]
    report = tuples(
        audit_sources(with_conflicting_columns(make_df(spark, SCHEMA, rows)))
    )
    assert report == reference_audit(rows)
    assert [
        row[3]
        for row in sorted(report, key=lambda row: row[5])
        if row[:3] == ("ties", "a", "term")
    ] == [*"zÉé～😀"]
    assert [row[4] for row in report if row[0] == "mute"] == [0] * 6


def test_empty_table_returns_empty_report(spark):
    report = audit_sources(make_df(spark, SCHEMA))
    assert report.collect() == []
    assert report.columns == ["lang", "source", "part", "item", "value", "rank"]


def test_term_counts_from_many_runs_merge_into_one_row(spark):
    docs = make_df(
        spark,
        SCHEMA,
        [("en", "ab"[n % 2], f"the The {'x' * (n % 300 + 1)}") for n in range(700)],
    )
    frequencies = term_frequencies(
        docs.coalesce(2), min_documents=3, shards=2, block_bytes=1, page_bytes=1
    )
    assert tuples(frequencies, "term", "counts") == [
        ("the", [700, 700]),
        *(("x" * length, [3]) for length in range(1, 101)),
    ]


def test_buffer_spills_one_sorted_run_per_shard():
    buffer = PostingsBuffer()
    rows = make_corpus(2, documents=80, sources=4)
    for lang, source, text in rows:
        buffer.add(
            pa.record_batch(
                {"text": [text], "lang": [lang.encode()], "source_key": [len(source)]}
            )
        )
    [pages], runs = buffer.spill(shards=3, page_bytes=500), defaultdict(list)
    for page in pages.to_pylist():
        keys = deserialize_batch(page["page"])["key"].to_pylist()
        assert keys[0] == page["first_key"]
        runs[page["shard"]] += keys
    assert len(pages) > 3 * len(runs) == 9 and all(
        keys == sorted(set(keys)) for keys in runs.values()
    )
    expected = {
        f"{term}\0{lang}".encode() for lang, _, text in rows for term in terms_of(text)
    }
    assert sorted(sum(runs.values(), [])) == sorted(expected)


def make_single_source_batch(texts):
    group_columns = {"lang": [b""] * len(texts), "source_key": [0] * len(texts)}
    return pa.record_batch({"text": pa.array(texts, pa.string()), **group_columns})


def decode_term_counts(buffer):
    pages = (
        deserialize_batch(page.as_py())
        for spilled in buffer.spill(1, 1 << 20)
        for page in spilled["page"]
    )
    entries = (entry.values() for page in pages for entry in page.to_pylist())
    return {
        key[:-1].decode(): (doc_freq, np.frombuffer(postings, "<i8")[1])
        for key, doc_freq, postings in entries
    }


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAé😀 1]\\\x00\n", max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
def test_chunking_does_not_split_terms_or_double_count_documents(texts, passage_bytes):
    buffer = PostingsBuffer()
    terms_by_doc = list(map(terms_of, texts))
    buffer.add(make_single_source_batch(["before", *texts])[1:], passage_bytes)
    counts = Counter(sum(terms_by_doc, []))
    assert decode_term_counts(buffer) == {
        term: (sum(term in doc_terms for doc_terms in terms_by_doc), n)
        for term, n in counts.items()
    }


def test_peak_memory_stays_below_input_size_for_long_text():
    paragraph = prose(Random(4), 2000) + "\n"
    buffer = PostingsBuffer()
    batch = make_single_source_batch([paragraph * 1000])
    tracemalloc.start()
    buffer.add(batch, passage_bytes=1 << 18)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < batch.nbytes / 2
    assert decode_term_counts(buffer) == {
        term: (1, 1000 * n) for term, n in Counter(terms_of(paragraph)).items()
    }


@given(
    st.lists(st.sets(st.binary(max_size=2), max_size=30), max_size=6), st.integers(1, 5)
)
def test_merge_sorts_keys_with_one_open_page_per_run(runs, page_size):
    pages = [
        (sorted(keys)[offset : offset + page_size], run)
        for run, keys in enumerate(runs)
        for offset in range(0, 30, page_size)
    ]
    open_pages = []

    def read_page(keys, run):
        # The page being opened bounds how far the others can be read, so it is exempt from the one-page-per-run limit.
        assert len(open_pages) == len(set(open_pages))
        open_pages.append(run)
        yield from ((key, run, b"") for key in keys)
        open_pages.remove(run)

    merged = merge_pages(read_page(*page) for page in sorted(pages) if page[0])
    assert [key for key, _, _ in merged] == sorted(key for keys in runs for key in keys)


@given(st.integers(0, 10**15), st.integers(1, 10**15))
def test_smoothed_probabilities_are_exact_for_large_counts(count, other_count):
    assert smoothed_probabilities(np.array([count]), np.array([count + other_count]))[
        0
    ] == 1 + 10**9 * (count + 1) // (count + other_count)
