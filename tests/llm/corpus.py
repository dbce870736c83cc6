"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed st ing".split(),
    "de": "sch ein ung ber keit ä ü tz ge".split(),
    "fi": "kaa lla ssä yy uo ti nen ko".split(),
    "el": "κα το πο λη με σι να ρο".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label weight features prediction statistics fold signature found language chunk digest size token node "
    "component shard start ids spans n_words item_id text_hash findings block rank length about _draw _stratum "
    "row kept gone count preference"
).split()


def prose(rng: Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", "."], [20, 1, 2])[0] for word in words
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 2 3",
    "x",
    "\x00a\x00",
    "😀 ß İ ΣΑΣ",
    "y" * 700_000,
    prose(Random(0), 120_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
