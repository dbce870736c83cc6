"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from stationqc.llm.words import (
    NOT_ALPHANUMERIC,
    RaggedArray,
    TokenizedTexts,
    counts_to_offsets,
    is_in_byte_set,
    concat_texts,
    split_bytes,
)

# Common English insults. Slang and terms in other languages are learned from the labels.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass freak idiot idiots imbecile jackass jerk loser "
    "losers moron morons pathetic scum scumbag stupid trash vermin worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes".split()
# Leetspeak digits and symbols, and the letters they replace.
LOOKALIKES = b"013457@$!"
LOOKALIKE_LETTERS = b"oieastasi"

# One lexicon uses whole words; the other two use byte prefixes to cover unseen inflections.
LEXICON_STEM_BYTES = (None, 6, 4)
STRONG_WEIGHT = 2.5
SECOND_PERSON_WINDOW = 4

_LEXICON_FEATURES = (
    "density",
    "strong_density",
    "strong_terms",
    "highest_weight",
    "second_weight",
)
FEATURES = (
    "words",
    "insult_density",
    *(
        f"{kind}_{name}"
        for kind in ("word", "stem", "root")
        for name in _LEXICON_FEATURES
    ),
    "second_person_proximity",
    "capitals",
    "punctuation",
    "obfuscation",
)


@dataclass(frozen=True)
class Lexicon:
    """Term hashes, weighted by the log ratio of their frequency in toxic versus non-toxic documents."""

    terms: pd.Index
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return the weight of each term, or 0 for terms not in the lexicon."""
        return np.append(self.weights, 0.0)[self.terms.get_indexer(terms)]


def normalize_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Decode leetspeak between letters and tokenize. Return the words and each text's obfuscated character count."""
    data, offsets = concat_texts(texts)
    is_letter = is_in_byte_set(data, string.ascii_letters.encode())
    obfuscated = (
        np.flatnonzero(
            is_in_byte_set(data, LOOKALIKES + b"*#_")[1:-1]
            & is_letter[:-2]
            & is_letter[2:]
        )
        + 1
    )
    decoded = np.frombuffer(data, np.uint8).copy()
    decoded[obfuscated] = np.frombuffer(
        bytes.maketrans(LOOKALIKES, LOOKALIKE_LETTERS), np.uint8
    )[decoded[obfuscated]]
    return TokenizedTexts(split_bytes(decoded, offsets), NOT_ALPHANUMERIC), np.diff(
        np.searchsorted(obfuscated, offsets)
    )


def _is_in_word_list(hashes: RaggedArray, word_list: Sequence[str]) -> np.ndarray:
    return np.isin(hashes.values, TokenizedTexts(pa.array(word_list)).hashes().values)


def _lexicon_features(
    terms: RaggedArray, lexicon: Lexicon, weights: np.ndarray
) -> list[np.ndarray]:
    word_total = terms.counts + 1
    matches = RaggedArray(
        terms.values[weights > 0], counts_to_offsets(terms.count_where(weights > 0))
    ).distinct()
    match_weights = lexicon.weigh(matches.values)
    sorted_weights = np.append(
        match_weights[np.lexsort((-match_weights, matches.owners))], [0, 0]
    )
    return [
        RaggedArray(weights, terms.bounds).reduce(np.add) / word_total,
        terms.count_where(weights >= STRONG_WEIGHT) / word_total,
        matches.count_where(match_weights >= STRONG_WEIGHT),
        *(
            sorted_weights[matches.bounds[:-1] + rank] * (matches.counts > rank)
            for rank in (0, 1)
        ),
    ]


def _count_targeted_insults(
    hashes: RaggedArray, is_offensive: np.ndarray
) -> np.ndarray:
    """Count each text's offensive words within ``SECOND_PERSON_WINDOW`` words of a second-person pronoun."""
    positions = np.arange(len(is_offensive)) + hashes.owners * SECOND_PERSON_WINDOW
    pronoun_positions = positions[_is_in_word_list(hashes, SECOND_PERSON)]
    insult_positions = positions[is_offensive]
    is_targeted = np.searchsorted(
        pronoun_positions, insult_positions - SECOND_PERSON_WINDOW
    ) < np.searchsorted(
        pronoun_positions, insult_positions + SECOND_PERSON_WINDOW, "right"
    )
    return np.bincount(
        hashes.owners[is_offensive][is_targeted], minlength=len(hashes.counts)
    )


def toxicity_features(texts: pa.Array, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text, without truncation. Null and empty texts get all zeros."""
    words, obfuscation_counts = normalize_words(texts)
    hashes = words.hashes()
    word_total = hashes.counts + 1
    byte_total = np.diff(words.byte_bounds)
    is_offensive = _is_in_word_list(hashes, INSULTS)
    columns = [np.log(word_total), hashes.count_where(is_offensive) / word_total]
    for stem_bytes, lexicon in zip(LEXICON_STEM_BYTES, lexicons, strict=True):
        terms = words.hashes(stem_bytes) if stem_bytes else hashes
        weights = lexicon.weigh(terms.values)
        columns += _lexicon_features(terms, lexicon, weights)
        is_offensive |= weights >= STRONG_WEIGHT
    columns += [
        _count_targeted_insults(hashes, is_offensive) / word_total,
        words.count_bytes(string.ascii_uppercase.encode()) / byte_total,
        words.count_bytes(b"!?") / byte_total,
        obfuscation_counts / word_total,
    ]
    return np.column_stack(columns)
