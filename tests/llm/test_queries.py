"""Test exact queries against reference SQL and model-based queries for data leakage."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from stationqc.llm import queries
from stationqc.llm.selection import held_out
from stationqc.sources.tables import read_tables
from stationqc.statements import load_statements
from tests.comparing import assert_same_rows

STATEMENTS = load_statements([Path(queries.__file__).with_name("sql")])


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.duplicate_groups, "duplicate_groups"),
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.license_notices, "license_names"),
        (queries.source_divergence, "source_divergence"),
        (queries.source_mix, "mixing_targets"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(STATEMENTS[statement]))
    assert expected.num_rows > 0
    assert_same_rows(
        query(spark, sample_dir).toArrow().select(range(expected.num_columns)), expected
    )


@pytest.mark.parametrize(
    "query, split",
    [
        (queries.quality_scores, queries.QUALITY_SPLIT),
        (queries.toxicity_scores, queries.TOXICITY_SPLIT),
        (queries.document_languages, queries.LANGUAGE_SPLIT),
    ],
)
def test_scores_do_not_depend_on_source_or_held_out_labels(
    spark, sample_dir, tmp_path, query, split
):
    def replace_held_out(name, value):
        return when(held_out(*split), value).otherwise(col(name))

    docs, labels = read_tables(spark, sample_dir, "documents", "labels")
    altered_docs = docs.withColumns(
        {"lang": replace_held_out("lang", "xx"), "source": lit("x")}
    )
    altered_docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = {
        name: replace_held_out(name, 1 - col(name)) for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)).toArrow(), query(spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
        queries.page_texts,
        queries.stored_tokens,
        queries.nearest_vectors,
        queries.duplicate_groups,
        queries.benchmark_overlap,
        queries.license_notices,
        queries.packed_sequences,
        queries.source_divergence,
        queries.source_mix,
    ],
)
def test_empty_tables_return_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
