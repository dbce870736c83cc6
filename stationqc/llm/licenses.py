"""Detect license notices using a positional index of their rarest words.

A template is the standard wording of a notice, in which some key phrases are required. The index stores the
words of each key phrase that have the highest inverse document frequency (IDF) in the corpus, with their
offsets. Each occurrence of these words votes for a candidate start position, and only positions supported by
all of a phrase's postings are verified word by word. No occurrence is missed, regardless of the IDF values.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stationqc.llm.batches import iter_row_chunks
from stationqc.llm.words import (
    NOT_ALPHANUMERIC,
    RaggedArray,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
)

FINDINGS_TYPE = (
    "array<struct<word: long, template: string, label: string, score: double>>"
)


class Template(NamedTuple):
    """A notice's wording, with its key phrases in square brackets."""

    name: str
    label: str
    wording: str


# Notices identified by the license name alone.
NAMED_LICENSES = (
    Template(
        "apache-name", "apache", "Licensed under the [Apache License], Version 2.0"
    ),
    Template("cc-by-name", "cc-by", "Licensed under [CC BY] 4.0"),
    Template(
        "gpl-name",
        "gpl",
        "Licensed under the terms of the [GNU General Public License], version",
    ),
    Template("mit-name", "mit", "Released under the [MIT License]"),
)
# Additional licenses and the wording of standard license headers.
OTHER_NOTICES = (
    Template(
        "agpl-name",
        "agpl",
        "under the terms of the [GNU Affero General Public License], version",
    ),
    Template(
        "apache-url",
        "apache",
        "a copy of the License at http://www.[apache.org/licenses/LICENSE]-2.0",
    ),
    Template("bsd-name", "bsd", "Licensed under the 3-Clause [BSD License]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "cc-by-title",
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    Template("cc-by-nc-name", "cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc-title",
        "cc-by-nc",
        "under a Creative Commons [Attribution-NonCommercial] 4.0 License",
    ),
    Template("cc-by-nd-name", "cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template("cc-by-sa-name", "cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa-title",
        "cc-by-sa",
        "under a Creative Commons [Attribution-ShareAlike] 4.0 License",
    ),
    Template("cc0-name", "cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose with or without fee] "
        "is hereby granted",
    ),
    Template(
        "lgpl-name",
        "lgpl",
        "under the terms of the [GNU Lesser General Public License], version",
    ),
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template(
        "mpl-name",
        "mpl",
        "is subject to the terms of the [Mozilla Public License], v. 2.0",
    ),
    Template(
        "rights-reserved", "all-rights-reserved", "Copyright. [All rights reserved]"
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
    ),
)
TEMPLATES = NAMED_LICENSES + OTHER_NOTICES


class _Phrase(NamedTuple):
    template: int
    offset: int
    words: np.ndarray


def _hash_words(texts: Sequence[str] | pa.Array) -> RaggedArray:
    return TokenizedTexts(pa.array(texts, pa.string()), NOT_ALPHANUMERIC).hashes()


def _vocabulary(templates: Sequence[Template]) -> pd.Index:
    return pd.Index(
        np.unique(_hash_words([template.wording for template in templates]).values)
    )


class LicenseIndex:
    """Index of each key phrase's ``rare_words`` rarest words. Later phrases may shift by up to ``slack`` words."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: np.ndarray,
        rare_words: int = 2,
        slack: int = 8,
    ) -> None:
        self.templates = templates
        self.vocabulary = _vocabulary(templates)
        self.idf = idf
        self.slack = slack
        self.wordings, self.phrases = [], []
        for template_id, template in enumerate(templates):
            segments = _hash_words(re.split(r"[][]", template.wording))
            word_ids = self.vocabulary.get_indexer(segments.values)
            key_phrases = [
                _Phrase(template_id, start, word_ids[start:end])
                for start, end in list(pairwise(segments.bounds))[1::2]
            ]
            if not key_phrases or not all(len(phrase.words) for phrase in key_phrases):
                raise ValueError(
                    f"The template {template.name} needs key phrases in square brackets"
                )
            self.wordings.append(word_ids)
            self.phrases += key_phrases
        postings = sorted(
            (phrase.words[offset], phrase_id, offset)
            for phrase_id, phrase in enumerate(self.phrases)
            for offset in np.argsort(-idf[phrase.words], kind="stable")[:rare_words]
        )
        word_ids, self.posting_phrases, self.posting_offsets = np.array(postings).T
        self.posting_counts = np.bincount(word_ids, minlength=len(idf) + 1)

    def _phrase_starts(self, word_ids: np.ndarray) -> dict[int, np.ndarray]:
        """Map each matched key phrase to its start positions in ``word_ids``, where -1 means out of vocabulary."""
        counts = self.posting_counts[word_ids]
        hits = np.flatnonzero(counts)
        postings = concat_ranges(
            counts_to_offsets(self.posting_counts)[word_ids[hits]], counts[hits]
        )
        starts = np.repeat(hits, counts[hits]) - self.posting_offsets[postings]
        packed_keys, votes = np.unique(
            (self.posting_phrases[postings] << 32 | starts)[starts >= 0],
            return_counts=True,
        )
        candidates = packed_keys[
            votes == np.bincount(self.posting_phrases)[packed_keys >> 32]
        ]
        matches = {}
        for phrase_id in np.unique(candidates >> 32):
            expected = self.phrases[phrase_id].words
            starts = candidates[candidates >> 32 == phrase_id] & 0xFFFFFFFF
            actual = word_ids.take(
                starts[:, None] + np.arange(len(expected)), mode="clip"
            )
            matches[phrase_id] = starts[(actual == expected).all(axis=1)]
        return matches

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and license findings for each text."""
        hashes = _hash_words(texts)
        word_ids = np.insert(
            self.vocabulary.get_indexer(hashes.values), hashes.bounds[1:], -1
        )
        bounds = hashes.bounds + np.arange(len(hashes.bounds))
        phrase_starts = self._phrase_starts(word_ids)
        vocab_hits = np.flatnonzero(word_ids >= 0)

        def occurs_near(
            positions: np.ndarray, anchors: np.ndarray, min_offset: int, max_offset: int
        ) -> np.ndarray:
            """Check each anchor for one of ``positions`` in the same text and offset range, widened by ``slack``."""
            text_index = np.searchsorted(bounds, anchors, "right") - 1
            low = np.maximum(anchors + min_offset - self.slack, bounds[text_index])
            high = np.minimum(
                anchors + max_offset + self.slack + 1, bounds[text_index + 1]
            )
            return np.searchsorted(positions, low) < np.searchsorted(positions, high)

        rows = []
        for template_id in {
            self.phrases[phrase_id].template for phrase_id in phrase_starts
        }:
            phrase_matches = [
                (phrase_starts.get(phrase_id, vocab_hits[:0]), phrase.offset)
                for phrase_id, phrase in enumerate(self.phrases)
                if phrase.template == template_id
            ]
            (anchors, anchor_offset), wording = (
                phrase_matches[0],
                self.wordings[template_id],
            )
            for starts, offset in phrase_matches[1:]:
                anchors = anchors[
                    occurs_near(
                        starts, anchors, offset - anchor_offset, offset - anchor_offset
                    )
                ]
            distinct_ids = np.unique(wording)
            present = [
                occurs_near(
                    vocab_hits[word_ids[vocab_hits] == word_id],
                    anchors,
                    -anchor_offset,
                    len(wording) - anchor_offset,
                )
                for word_id in distinct_ids
            ]
            scores = np.round(
                self.idf[distinct_ids] @ present / self.idf[distinct_ids].sum(), 9
            )
            name, label, _ = self.templates[template_id]
            rows += [
                (anchor, name, label, score)
                for anchor, score in zip(anchors.tolist(), scores.tolist())
            ]

        findings = [[] for _ in range(len(texts))]
        for anchor, *finding in sorted(rows):
            text_index = np.searchsorted(bounds, anchor, "right") - 1
            findings[text_index].append((anchor - bounds[text_index], *finding))
        fields = {
            "word": pa.int64(),
            "template": pa.string(),
            "label": pa.string(),
            "score": pa.float64(),
        }
        return hashes.counts, pa.array(findings, pa.list_(pa.struct(fields)))


def build_license_index(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> LicenseIndex:
    """Build an index of ``templates``, computing the IDF of their words in a single pass over ``docs``."""
    vocabulary = _vocabulary(templates)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each word's document frequency, with the total document count as the last row."""
        doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_row_chunks(batches):
            hashes = _hash_words(chunk["text"])
            word_ids = vocabulary.get_indexer(hashes.values)
            doc_words = RaggedArray(
                word_ids[word_ids >= 0],
                counts_to_offsets(hashes.count_where(word_ids >= 0)),
            ).distinct()
            doc_counts += np.append(
                np.bincount(doc_words.values, minlength=len(vocabulary)), len(chunk)
            )
        yield pa.record_batch({"word": np.arange(len(doc_counts)), "texts": doc_counts})

    totals = np.zeros(len(vocabulary) + 1)
    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "word long, texts long"
    )
    for word_id, doc_count in partial_counts.groupBy("word").sum("texts").collect():
        totals[word_id] = doc_count
    return LicenseIndex(templates, 1 + np.log((totals[-1] + 1) / (totals[:-1] + 1)))


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``findings`` for every row regardless of id, treating null text as empty.

    A finding is a match of all of a template's key phrases anywhere in the text. It contains ``word`` (the zero-based
    position of the first phrase), the ``template`` name, its ``label``, and a ``score`` from 0 to 1: the IDF-weighted
    fraction of the template's words found around the match. Findings are sorted by word, then by template.
    Empty input produces no rows.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], *index.scan(chunk["text"])],
                ["doc_id", "n_words", "findings"],
            )

    texts = docs.selectExpr("CAST(doc_id AS long)", "text")
    return texts.mapInArrow(
        scan_batches, f"doc_id long, n_words long, findings {FINDINGS_TYPE}"
    )
