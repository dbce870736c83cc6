"""The corpus operators applied to whole tables. Each function takes a session and the folder of the tables.

Every one of them gives an empty result, with its usual columns, if its tables are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
)

from stationqc.llm.batches import minhash_signature, configure_arrow_batch_size
from stationqc.llm.decontamination import measure_contamination
from stationqc.llm.divergence import audit_sources
from stationqc.llm.encoding import Encoder, resolve_tokenizer_path
from stationqc.llm.extraction import fit_block_labeller, extract_main_text
from stationqc.llm.jaccard import find_near_duplicate_groups
from stationqc.llm.language import fit_language_model, identify_languages
from stationqc.llm.licenses import NAMED_LICENSES, build_license_index, scan_licenses
from stationqc.llm.mixing import mix_sources, assign_schedules_round_robin, word_count
from stationqc.llm.packing import MAX_PER_SOURCE, pack_documents
from stationqc.llm.quality import (
    QualityModel,
    fit_quality_model,
    materialize_statistics,
)
from stationqc.llm.search import top_inner_products
from stationqc.llm.selection import held_out, prefilter_by_doc_id
from stationqc.llm.token_store import ids_checksum, read_tokens, write_tokens
from stationqc.llm.toxicity import fit_toxicity, score_toxicity
from stationqc.llm.vectors import quantize
from stationqc.sources.scratch import create_scratch_folder
from stationqc.sources.tables import read_table, read_tables

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# The number of folds, and the one that a model does not learn from.
QUALITY_SPLIT = (3, 1)
TOXICITY_SPLIT = LANGUAGE_SPLIT = (4, 2)
# Weights at the start, the middle and the end of training. Over the whole run they come to 3, 1 and 2.
CURRICULUM = ((4, 3, 2), (0.5, 0.5, 2.5), (1.5, 2.5, 1.5))


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, split: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out(*split))
        .select("doc_id", col(name).alias("label"))
    )


def _scores_to_predictions(
    scores: DataFrame, split: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        held_out(*split).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(described: DataFrame, data_dir: str) -> QualityModel:
    """The model that the labels outside the held-out third teach about ``doc_id`` and ``statistics``."""
    labels = _read_training_labels(
        described.sparkSession, data_dir, "quality", QUALITY_SPLIT
    )
    return fit_quality_model(described.join(labels, "doc_id"))


def train_quality_model_from_texts(docs: DataFrame, data_dir: str) -> QualityModel:
    """The :func:`quality_model` of ``docs``, without describing texts that it is known not to learn from."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "quality", QUALITY_SPLIT
    )
    examples = prefilter_by_doc_id(
        docs.select("doc_id", "text").filter(~held_out(*QUALITY_SPLIT)), labels
    )
    return train_quality_model(materialize_statistics(examples), data_dir)


def build_packing_plan(
    docs: DataFrame, max_per_source: int = MAX_PER_SOURCE, exact_groups: bool = True
) -> DataFrame:
    """Pack the tokens and end ids of ``docs`` into sequences of 2,048, mixing sources and parting near duplicates.

    No sequence holds two documents of a group that a Jaccard index of 0.8 over five-word shingles links. Without
    ``exact_groups`` only texts with the same least shingle are parted, which is for a corpus already rid of such links.
    """
    n_tokens = (
        Encoder.from_file(resolve_tokenizer_path(TOKENIZER)).count_tokens() + 1
    ).alias("n_tokens")
    if exact_groups:
        clusters = find_near_duplicate_groups(docs).selectExpr(
            "doc_id", "component_id AS cluster"
        )
        described = docs.select("doc_id", "source", n_tokens).join(
            clusters.hint("merge"), "doc_id"
        )
    else:
        described = docs.select(
            "doc_id", "source", n_tokens, minhash_signature("text").alias("cluster")
        )
    return pack_documents(described, max_per_source=max_per_source)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being good, with a third of the labels held out."""
    described = materialize_statistics(read_table(spark, data_dir, "documents"))
    score = train_quality_model(described, data_dir).score("statistics")
    return _scores_to_predictions(
        described.select("doc_id", score.alias("score")), QUALITY_SPLIT, 0.5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, flagged from 0.3 on, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_SPLIT)
    )
    return _scores_to_predictions(score_toxicity(docs, model), TOXICITY_SPLIT, 0.3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, with a quarter of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    unseen = held_out(*LANGUAGE_SPLIT)
    found = identify_languages(docs, fit_language_model(docs.filter(~unseen)))
    return found.select(
        "doc_id", unseen.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id", "url", extract_main_text(fit_block_labeller(pages)).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, and read back each document's place, length and checksum."""
    configure_arrow_batch_size(spark)
    store = f"{create_scratch_folder(spark, 'tokens')}/store"
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store,
        Encoder.from_file(resolve_tokenizer_path(TOKENIZER)),
        END_ID,
    )
    return read_tokens(spark, store).select(
        "doc_id", "start", "n_tokens", ids_checksum().alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the greatest inner product, in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, linked by a Jaccard index of 0.85 over four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in 13-word passages of the benchmark, and a digest of the items."""
    found = measure_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    listed = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    items = [
        size("item_ids").cast("long").alias("n_items"),
        sha2(listed, 256).alias("items_sha256"),
    ]
    return found.select("doc_id", "n_words", "n_hit", *items, "contaminated")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names one of four common licenses (the base), and the labels of all its notices."""
    docs = read_table(spark, data_dir, "documents")
    base = F.filter(
        "findings",
        lambda found: found["template"].isin(
            [template.name for template in NAMED_LICENSES]
        ),
    )

    def listed(labels: str) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    scanned = scan_licenses(docs, build_license_index(docs)).withColumn("base", base)
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        listed("base.label").alias("base_labels"),
        listed("findings.label").alias("labels"),
        coalesce(array_max("findings.score"), lit(0.0)).alias("score"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    max_per_source: int = MAX_PER_SOURCE,
    exact_groups: bool = True,
) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return build_packing_plan(
        read_table(spark, data_dir, "documents"), max_per_source, exact_groups
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabulary of every source lies from the others of its language, and its 200 most telling terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a curriculum of one and a half times the corpus takes, and when."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(
        sizes,
        assign_schedules_round_robin(docs, CURRICULUM),
        total_share=1.5,
        max_repeats=2,
    ).documents
