"""Test token ids against the reference tokenizer, storage round trips and the Parquet file layout."""

import struct
import zlib
from itertools import accumulate, chain
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stationqc.llm import encoding
from stationqc.llm.batches import BATCH_BYTES_SETTING
from stationqc.llm.encoding import Encoder, resolve_tokenizer_path
from stationqc.llm.queries import TOKENIZER, stored_tokens
from stationqc.llm.token_store import (
    StorageLayout,
    read_shards,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.building import make_df, tuples
from tests.inspecting import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"aBsΣİ1 \t\n\x0b\x1c\x85\xa0 ̸́.,!?:='<|😀日\0",
    "'s",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.by_words
    assert encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == [
        plain_ids(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    for text in (prose(Random(seed), 700) for seed in range(3)):
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  words\n\n here. "
    bpe_encoder = Encoder.from_file(path)
    assert not bpe_encoder.by_words
    expected = Tokenizer.from_file(path).encode(text).ids
    assert bpe_encoder.encode(pa.array([text, None])).to_arrow().to_pylist() == [
        expected,
        [],
    ]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, encoder, plain_ids):
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, "last"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", reversed(rows))
    )
    write_tokens(docs, str(tmp_path), encoder, end_id=2)
    ids = [[*plain_ids(text), 2] for _, text in rows]
    expected = [
        (row[0], start, len(seq), seq)
        for row, seq, start in zip(rows, ids, accumulate([0, *map(len, ids)]))
    ]
    assert tuples(read_tokens(spark, str(tmp_path))) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs, str(tmp_path), encoder, end_id=2)


def test_empty_table_writes_empty_store(spark, tmp_path, encoder):
    write_tokens(documents(spark, []), str(tmp_path), encoder, end_id=2)
    assert (
        read_tokens(spark, str(tmp_path)).count()
        == read_token_range(spark, str(tmp_path), 0, 9).count()
        == 0
    )


@pytest.mark.parametrize(
    "id_encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_match_layout_and_support_selective_reads(
    spark, tmp_path, encoder, plain_ids, id_encoding, name
):
    texts = [prose(Random(seed), 60) for seed in range(1500)]
    path = str(tmp_path)
    layout = StorageLayout(
        id_encoding,
        shard_documents=150,
        row_group_bytes=8192,
        page_bytes=4096,
        page_documents=8,
    )
    write_tokens(documents(spark, texts), path, encoder, 2, layout)
    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("part-*"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(1500))
    assert len(files) == read_shards(spark, path).count() >= 10
    assert sum(file.num_row_groups for file in files) > len(files)
    row_group = files[0].metadata.row_group(0)
    assert (
        name in row_group.column(4).encodings
        and "DELTA_BINARY_PACKED" in row_group.column(0).encodings
    )
    assert all(
        row_group.column(n).has_offset_index and row_group.column(n).has_column_index
        for n in range(5)
    )

    plan = physical_plan(
        read_tokens(spark, path).filter("doc_id = 7").select("start"), "formatted"
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan
    stream = list(chain.from_iterable([*plain_ids(text), 2] for text in texts))
    for start, end in [
        (3, 9),
        (500, len(stream) // 2),
        (len(stream) - 3, len(stream) + 9),
        (7, 7),
    ]:
        parts = tuples(read_token_range(spark, path, start, end), "start", "ids")
        assert [token for _, ids in parts for token in ids] == stream[start:end]


def test_sample_corpus_round_trips(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*plain_ids(row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert tuples(stored_tokens(spark, sample_dir)) == expected


def test_write_shards_by_text_size_and_restores_session_config(
    spark, tmp_path, encoder
):
    session = spark.newSession()
    session.conf.unset(BATCH_BYTES_SETTING)
    write_tokens(
        documents(session, ["word " * 200] * 100),
        str(tmp_path),
        encoder,
        2,
        StorageLayout(shard_text_bytes=2000),
    )
    assert (
        read_shards(session, str(tmp_path)).count() >= 50
        and session.conf.get(BATCH_BYTES_SETTING, None) is None
    )


def test_shard_limits_hold_with_skewed_text_lengths(spark, tmp_path, encoder):
    texts = ["word " * (200 if 500 <= doc_id < 600 else 1) for doc_id in range(2000)]
    write_tokens(
        documents(spark, texts),
        str(tmp_path),
        encoder,
        2,
        StorageLayout(shard_documents=250, shard_text_bytes=5000),
    )
    shards = tuples(read_shards(spark, str(tmp_path)), "first_doc_id", "last_doc_id")
    assert [
        doc_id for first, last in shards for doc_id in range(first, last + 1)
    ] == list(range(2000))
    assert all(
        last - first < 250 and sum(map(len, texts[first:last])) < 5000
        for first, last in shards
    )
