"""Mix sources according to target weights that vary during training, using only built-in Spark SQL.

A source's schedule is a piecewise linear weight curve with evenly spaced knots from the start of training (0) to
its end (1). Its total integral determines how many words the source supplies, and its cumulative integral how many
are due at each point. Inverting this cumulative demand gives each document its position in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    regexp_substr,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stationqc.llm.running_sums import assign_range_buckets, with_exclusive_prefix_sums
from stationqc.llm.selection import group_count, deduplicate_by_doc_id
from stationqc.operators.joins import join_summary
from stationqc.sources.scratch import materialize, materialize_with_metrics

BUCKET_ROWS = 1 << 10
MAX_BUCKETS = 1 << 20
SHARD_WORDS = 1 << 25


class MixPlan(NamedTuple):
    """The data mixing plan for a training run.

    Attributes:
        sources: ``source``, ``source_size``, ``weight`` and ``target`` for every source.
        order: ``position``, ``start``, ``doc_id``, ``source``, ``epoch`` and ``taken``: one row per document
            occurrence, sorted by position across files. ``start`` is its word offset in the run.
        documents: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and the sorted ``positions``
            for every document, whether sampled or not.
    """

    sources: DataFrame
    order: DataFrame
    documents: DataFrame


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add ``key``, a null-safe join key for ``source``."""
    return df.withColumn("key", array(col("source").cast("string")))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return each ``source`` in ``docs`` with a ``schedule``, assigned round-robin in code point order, nulls last."""
    by_name = asc_nulls_last("source")
    sources = assign_range_buckets(
        docs.select(col("source").cast("string")).distinct(), by_name
    )
    choices = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    numbered = with_exclusive_prefix_sums(sources, [], [by_name], number=lit(1))
    return numbered.select(
        "source",
        get(choices, (col("number") % len(schedules)).cast("int")).alias("schedule"),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each source's ``schedule`` and add its cumulative ``areas`` per knot and total area as ``weight``."""
    is_valid = expr(
        "size(schedule) > 0 AND forall(schedule, weight -> weight BETWEEN 0 AND 1e12)"
    )
    validated = when(is_valid & (col("versions") == 1), col("schedule")).otherwise(
        raise_error(
            lit("A source needs exactly one schedule, with weights from 0 to 1e12")
        )
    )
    distinct = (
        _with_join_key(schedules)
        .select("key", col("schedule").cast("array<double>"))
        .distinct()
    )
    per_source = distinct.groupBy("key").agg(
        F.max("schedule").alias("schedule"), count("*").alias("versions")
    )
    trapezoids = "aggregate(slice(schedule, 1, i), 0D, (sum, earlier) -> sum + earlier) + (weight - schedule[0]) / 2"
    return (
        per_source.select("key", validated.alias("schedule"))
        .withColumn(
            "schedule",
            expr("if(size(schedule) = 1, concat(schedule, schedule), schedule)"),
        )
        .withColumn(
            "areas",
            expr(
                f"transform(schedule, (weight, i) -> ({trapezoids}) / (size(schedule) - 1))"
            ),
        )
        # Decimal sums are order-independent, which keeps the targets deterministic.
        .withColumn("weight", element_at("areas", -1).cast("decimal(25, 12)"))
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap (water-filling).

    Sources saturate in order of size per weight. Assuming that only a prefix of them is saturated never overestimates
    the words per unit of weight for the rest, and is exact for one prefix, so the maximum estimate is used.
    """
    weighted = sources.filter("weight > 0").selectExpr(
        "key", "source_size", "weight", "source_size / weight AS depth"
    )
    sums = {"full_size": col("source_size"), "full_weight": col("weight")}
    prefixes = with_exclusive_prefix_sums(
        assign_range_buckets(weighted, "depth", "key"), [], ["depth", "key"], **sums
    )
    uncapped_weight = lit(weighted.agg(zeroifnull(F.sum("weight"))).first()[0]) - col(
        "full_weight"
    )
    level = (
        prefixes.agg(
            F.max((budget - max_repeats * col("full_size")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(level * col("weight"), max_repeats * col("source_size"))
    )


def _hash_to_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def _sample_epochs(docs: DataFrame, seed: int, bucket_rows: int) -> DataFrame:
    """Sample each source, reshuffling every ``epoch``, until its target word count is met exactly."""
    target_words = expr("floor(target + 1e-6)")
    epochs = explode(
        sequence(lit(0), (ceil(target_words / col("source_size")) - 1).cast("int"))
    )
    n_buckets = least(ceil(col("source_documents") / bucket_rows), lit(MAX_BUCKETS))
    candidates = (
        docs.filter((col("size") > 0) & (target_words > 0))
        .withColumn("epoch", epochs)
        .withColumn("turn", _hash_to_uniform("doc_id", "epoch", lit(seed)))
        .withColumn("bucket", floor(col("turn") * n_buckets))
    )
    with_offsets = with_exclusive_prefix_sums(
        candidates, ["key", "epoch"], ["turn", "doc_id"], ahead=col("size")
    )
    word_offset = col("epoch") * col("source_size") + col("ahead")
    taken = least("size", target_words - word_offset)
    # Use a random offset within the document; otherwise all single-document sources would be scheduled at once.
    demand = (word_offset + taken * _hash_to_uniform("turn")) / target_words
    return with_offsets.filter(taken > 0).select(
        "doc_id", "key", "epoch", taken.alias("taken"), demand.alias("demand")
    )


def _with_position(samples: DataFrame) -> DataFrame:
    """Add ``position``, the inverse CDF of the normalized ``schedule`` evaluated at ``demand``."""
    n_steps = F.size("schedule") - 1
    area = col("demand") * element_at("areas", -1)
    with_step = samples.withColumn(
        "step", F.size(F.filter(F.slice("areas", 2, n_steps - 1), lambda x: x < area))
    )
    step = col("step")
    residual = (area - get("areas", step)) * n_steps
    weight = get("schedule", step)
    slope = get("schedule", step + 1) - weight
    # Solve weight * x + slope * x**2 / 2 = residual in a form that stays valid when the slope is zero.
    fraction = try_divide(
        2 * residual,
        weight + sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0))),
    )
    return with_step.withColumn(
        "position", (step + least(zeroifnull(fraction), lit(1.0))) / n_steps
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> MixPlan:
    """Plan a training run of ``total_share`` times the word count of ``docs`` (``doc_id``, ``source``, ``size``).

    ``schedules`` maps each ``source`` to its ``schedule``; a source without one has zero weight. Words are allocated
    in proportion to the area under each schedule. A target is capped at ``max_repeats`` times its source's size, which
    scales down that whole schedule, and the excess is redistributed by weight. If all sources are capped, the run is
    shorter. Each source meets its target to within one word: only its last document may be truncated, and documents
    are sampled without replacement within each epoch.

    Null is treated as a regular source. A null or negative size counts as 0, and such documents are never sampled.
    Rows with a null id are dropped, and duplicate ids keep the largest row. Position ties are broken by id. The plan
    depends on ``seed`` but not on input partitioning. Empty input produces an empty plan.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    valid_docs = _with_join_key(docs.select("doc_id", "source", "size")).filter(
        "doc_id IS NOT NULL"
    )
    deduped = valid_docs.groupBy("doc_id").agg(
        F.max(struct(size, "key")).alias("largest")
    )
    sizes, n_docs, n_words = materialize_with_metrics(
        deduped.select("doc_id", "largest.*"), "sizes", F.sum("size")
    )

    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_documents")
    )
    scheduled = totals.join(_integrate_schedules(schedules), "key", "left").withColumn(
        "weight", zeroifnull("weight")
    )
    sources, n_sources = materialize_with_metrics(scheduled, "sources")
    sources = _allocate_targets(
        sources, float(total_share) * (n_words or 0), float(max_repeats)
    )

    def join_sources(df: DataFrame, *columns: str) -> DataFrame:
        return join_summary(
            df,
            sources.select("key", *columns),
            ["key"],
            spread_by=["doc_id"],
            at_most=n_sources,
        )

    samples = _sample_epochs(
        join_sources(sizes, "source_size", "source_documents", "target"),
        seed,
        bucket_rows,
    )
    source = col("key")[0].alias("source")
    bucket = floor(
        col("position") * min(group_count(n_docs, bucket_rows), MAX_BUCKETS)
    ).alias("bucket")
    positioned = _with_position(join_sources(samples, "schedule", "areas"))
    positioned = materialize(
        positioned.select("position", "doc_id", source, "epoch", "taken", bucket),
        "positions",
    )
    by_position = ["position", "doc_id", "epoch"]
    with_offsets = with_exclusive_prefix_sums(
        positioned, [], by_position, start=col("taken")
    )
    order = with_offsets.select(
        "position", "start", "doc_id", "source", "epoch", "taken"
    ).orderBy(*by_position)
    order = materialize(order, "training-order")

    usage = order.groupBy("doc_id").agg(
        F.sum("taken").alias("taken"), collect_list("position").alias("positions")
    )
    documents = (
        join_sources(sizes, "source_size", "target")
        .join(usage, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            coalesce(sort_array("positions"), array()).alias("positions"),
        )
    )
    return MixPlan(
        sources.select(source, "source_size", col("weight").cast("double"), "target"),
        order,
        documents,
    )


def _truncate_text() -> Column:
    """Truncate ``text`` after ``taken`` words, leaving it unchanged if it has exactly that many."""
    # Java's regex engine matches possessive quantifiers iteratively, so long texts cannot overflow the stack.
    prefix_pattern = format_string(
        r"\A(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){%d}+", "taken"
    )
    error = raise_error(
        format_string(
            "Document %s lacks the %d words that the mix takes", "doc_id", "taken"
        )
    )
    is_exact = col("words") == col("taken")
    is_longer = col("words") > col("taken")
    return (
        when(is_exact, col("text"))
        .when(is_longer, regexp_substr("text", prefix_pattern))
        .otherwise(error)
    )


def write_mix(
    mix: MixPlan, docs: DataFrame, path: str, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Write the sampled texts in training order to the new directory ``path`` and return the written rows.

    The output is ``mix.order`` joined with ``text`` from ``docs``; ``mix`` must have been planned with
    :func:`word_count` as size. Each ``shard`` is one Parquet file holding the rows that start within its range of
    ``shard_words`` words, so file sizes are balanced regardless of source skew, and sorting needs no sampling pass.

    Texts of any length are unchanged, except each source's last, which may be truncated at a word boundary. Null and
    blank texts are never used, and duplicate ids keep the row with the most words. An empty plan produces an empty
    table. The job fails if a planned document is missing or has become too short.
    """
    texts = deduplicate_by_doc_id(
        docs.select("doc_id", "text", word_count("text").alias("words")), -col("words")
    )
    n_shards = group_count(mix.order.agg(F.sum("taken")).first()[0], shard_words)
    shard = expr(f"int(start DIV {shard_words:d})").alias("shard")
    joined = mix.order.join(texts.hint("merge"), "doc_id", "left")
    rows = joined.select(*mix.order.columns, shard, _truncate_text().alias("text"))
    partitioned = rows.repartitionById(n_shards, "shard").sortWithinPartitions("start")
    partitioned.write.option("maxRecordsPerFile", 0).parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)
