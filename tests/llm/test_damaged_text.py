"""Spark strings may contain invalid UTF-8. These tests check that such a row does not fail a job."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit

from stationqc.llm.batches import minhash_signature
from stationqc.llm.encoding import Encoder, resolve_tokenizer_path
from stationqc.llm.extraction import fit_block_labeller, extract_main_text
from stationqc.llm.language import fit_language_model
from stationqc.llm.licenses import build_license_index, scan_licenses
from stationqc.llm.quality import document_statistics
from tests.building import tuples
from tests.llm.corpus import prose

# Synthetic text with a Latin-1 letter, an invalid byte and a truncated multi-byte sequence.
INVALID_UTF8 = prose(Random(1), 60).encode() + b" caf\xe9, \xff MIT License \xe2\x82"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    df = spark.createDataFrame(
        [(0, INVALID_UTF8), (1, REPAIRED_TEXT.encode())], "doc_id long, text binary"
    )
    return df.selectExpr("doc_id", "string(text) AS text", "'en' AS lang").coalesce(1)


def values(df, column):
    return [value for _, value in tuples(df.select("doc_id", column.alias("value")))]


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_count_matches_repaired_text(docs, tokenizer):
    invalid_count, repaired_count = values(
        docs, Encoder.from_file(resolve_tokenizer_path(tokenizer)).count_tokens()
    )
    assert invalid_count == repaired_count > 60


def test_predicted_language_matches_repaired_text(docs):
    assert values(docs, fit_language_model(docs).predict()["lang_pred"]) == ["en", "en"]


def test_extraction_returns_repaired_text(docs):
    html = concat(lit("<html><body><article><p>"), "text", lit("</p></article>"))
    pages = docs.withColumns({"page_id": col("doc_id"), "html": html})
    assert values(pages, extract_main_text(fit_block_labeller(pages))) == [
        REPAIRED_TEXT,
        REPAIRED_TEXT,
    ]


def test_byte_level_operators_accept_invalid_utf8(docs):
    assert None not in values(docs, document_statistics()) + values(
        docs, minhash_signature("text")
    )
    assert values(
        scan_licenses(docs, build_license_index(docs)), col("findings.label")
    ) == [["mit"], ["mit"]]
