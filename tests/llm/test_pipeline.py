"""Test the pipeline on a synthetic corpus with a targeted case for each stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from stationqc.sources.scratch import materialize
from stationqc.sources.tables import read_table
from tests.building import make_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, docs=(), labels=(), benchmark_items=()):
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    languages = ["en", "de"] * 100
    texts = dict(
        enumerate(prose(rng, rng.randint(3, 400), language) for language in languages)
    )
    labels = [(n, 1) for n in texts] + [(n, 0) for n in range(200, 230)]
    texts |= {
        n: prose(rng, 100).upper().replace(" ", rng.choice(["!! ", " | "]))
        for n in range(200, 232)
    }
    original = prose(rng, 300)
    passage = prose(rng, 30)
    texts |= {
        232: None,
        233: "",
        240: "1999, 20 301.",
        250: original,
        251: original,
        252: original + " The end.",
    }
    texts |= {
        260: f"{prose(rng, 150)} {passage}",
        261: f"{prose(rng, 390)} {' '.join(passage.split()[:13])}",
    }
    docs = [
        (n, text, languages[n] if n < 200 else None, rng.choice([None, *"abc"]))
        for n, text in texts.items()
    ]
    write_tables(spark, tmp_path, [*docs, docs[0]], labels, [(1, passage), (2, None)])

    df = read_table(spark, str(tmp_path), "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, df, str(tmp_path)), name)
        assert name == "packing" or output_df.dtypes == df.dtypes
        df, removed_ids[name] = output_df, ids(df) - ids(output_df)
    assert removed_ids == {
        "quality": set(range(200, 234)),
        "language": {240},
        "near_duplicates": {251, 252},
        "decontamination": {260},
        "packing": set(),
    }


@pytest.mark.parametrize(
    "docs, kept",
    [([], set()), ([(1, None), (2, prose(Random(1), 150_000), "en")], {2})],
    ids=len,
)
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, docs, kept):
    write_tables(spark, tmp_path, docs)
    assert ids(corpus_pipeline.run(spark, str(tmp_path))) == kept


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Write a corpus with nulls in every column, blank and very long texts, duplicates, and a null benchmark ID."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    rng = Random(2)
    duplicate_row = (4, prose(rng, 60), "en", "a", 1)
    passage = prose(rng, 30)
    docs = [
        (1, None, "en"),
        (2, ""),
        (3, " \n"),
        duplicate_row,
        duplicate_row,
        (5, duplicate_row[1]),
        (6, prose(rng, 60_000)),
    ]
    write_tables(
        spark,
        data_dir,
        [*docs, (None, passage)],
        [(None, 0), (4, None)],
        [(None, passage), (1, None)],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", [4, 4, 5, 6, None]),
        ("language", [4, 4, 5, 6, None]),
        ("near_duplicates", [1, 2, 3, 4, 6, None]),
        ("decontamination", [1, 2, 3, 4, 4, 5, 6]),
    ],
)
def test_each_filter_in_isolation_preserves_expected_edge_case_rows(
    spark, odd_corpus, name, expected
):
    docs = read_table(spark, odd_corpus, "documents")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and set(CONFLICTING_COLUMN_NAMES) < set(
        filtered_df.columns
    )
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert set(rows) <= set(docs.collect())


def test_packing_in_isolation_packs_each_doc_id_once(spark, odd_corpus):
    plan = corpus_pipeline.pack_sequences(
        spark, read_table(spark, odd_corpus, "documents"), odd_corpus
    ).toPandas()
    n_tokens = plan.groupby("doc_id", dropna=False)["n_tokens"].sum()
    assert n_tokens.index.tolist() == [1, 2, 3, 4, 5, 6]
    assert (
        n_tokens[1] == n_tokens[2] == n_tokens[3] == 1
        and n_tokens[4] == n_tokens[5]
        and n_tokens[6] > 60_000
    )
    assert plan[plan["doc_id"].isin([4, 5])]["sequence_id"].is_unique


def test_language_filter_keeps_all_rows_without_labelled_text(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, prose(Random(1), 50)), (2, None, "en")]
    )
    assert ids(corpus_pipeline.filter_language(spark, docs, "unused")) == {1, 2}
