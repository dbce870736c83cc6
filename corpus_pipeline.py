"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last preserve the input columns, regardless of their names. All stages process full
texts without truncation, accept nulls in any column, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationqc.llm.batches import configure_arrow_batch_size
from stationqc.llm.decontamination import decontaminate
from stationqc.llm.jaccard import drop_near_duplicates
from stationqc.llm.language import fit_language_model, filter_by_language
from stationqc.llm.quality import filter_by_quality
from stationqc.llm.queries import train_quality_model_from_texts, build_packing_plan
from stationqc.sources.scratch import materialize
from stationqc.sources.tables import read_table

# Maximum chunks per source in a sequence. Increase this if one source of short texts dominates the corpus.
MAX_PER_SOURCE = 3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``.

    Scores depend only on the text, so duplicate rows get the same result. Null and blank texts are dropped.
    A score of exactly 0.5 passes, and every text scores 0.5 when there are no labels.
    """
    configure_arrow_batch_size(spark)
    return filter_by_quality(docs, train_quality_model_from_texts(docs, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous.

    The model is trained on rows that have a ``lang``. Predictions depend only on the text, so duplicate rows
    get the same result. Texts that are null, contain no letters, or tie between two languages are dropped.
    If there are no languages to train on, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows are also deduplicated by id. Rows with null or blank text, or a null id, never match and are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which 13-word n-grams from ``benchmark`` cover at least 5% of the text.

    Overlap depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    If the benchmark is empty, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a packing plan that assigns every document token to a position in a sequence.

    Null or empty text yields only an end token, and null sources are exempt from the per-source limit. Rows with a
    null id are skipped, and the longest row is used for duplicate ids. Chunks of equal length are packed in id order.
    """
    configure_arrow_batch_size(spark)
    # Deduplication left one document per cluster, so a second Jaccard join would find no matches.
    return build_packing_plan(docs, MAX_PER_SOURCE, exact_groups=False)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
