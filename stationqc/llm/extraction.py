"""Main-text extraction with a recurrent block labeller.

A bidirectional LSTM reads the tag-path and hashed-word vectors of all leaf blocks of a page, so that each
block is classified in the context of the whole page (Leonhardt, Anand and Khosla, "Boilerplate Removal using a
Neural Sequence Labeling Model", 2020). Extraction is one pass over the pages, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from stationqc.llm.batches import apply_text_udf
from stationqc.llm.html_blocks import (
    VECTOR_SIZE,
    Block,
    vectorize_blocks,
    parse_leaf_blocks,
)
from stationqc.llm.lstm import Network, compute_logits, init_network, train
from stationqc.llm.page_labels import (
    OTHER,
    generate_synthetic_page,
    infer_markup_labels,
)
from stationqc.llm.selection import sample_by_key, group_count
from stationqc.llm.words import counts_to_offsets, decode_texts

LAYOUTS_PER_PAGE = 4
FILLER_LAYOUTS = 1000
WINDOW_BLOCKS = 128
_FILLER = (
    "The river rose through the night, and by morning the lower meadows lay under a sheet of brown water that "
    "reached from the mill to the foot of the old stone bridge.",
    "Nobody in the valley had expected the thaw to come so early in the year.",
    "It took a week to drain.",
)


def build_training_windows(
    blocks: list[Block], labels: list[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a page's block vectors and labels into evenly sized windows to bound the cost of a training step."""
    n_windows = group_count(len(blocks), WINDOW_BLOCKS)
    return list(
        zip(
            np.array_split(vectorize_blocks(blocks), n_windows),
            np.array_split(np.array(labels, np.int8), n_windows),
        )
    )


def _generate_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for html, seed in chain.from_iterable(
        zip(decode_texts(batch["html"]), batch["seed"].to_pylist()) for batch in batches
    ):
        blocks, rng = parse_leaf_blocks(html), Random(seed)
        labels = infer_markup_labels(blocks)
        paragraphs = [
            block.text for block, label in zip(blocks, labels) if label != OTHER
        ] or _FILLER
        pages = [
            (blocks, labels),
            *(
                generate_synthetic_page(paragraphs, rng)
                for _ in range(LAYOUTS_PER_PAGE)
            ),
        ]
        vectors, labels = zip(
            *(window for page in pages for window in build_training_windows(*page))
        )
        yield pa.record_batch(
            {
                "vectors": [window.astype(np.float16).tobytes() for window in vectors],
                "labels": [window.tobytes() for window in labels],
            }
        )


def fit_block_labeller(
    pages: DataFrame, max_pages: int = 400, updates: int = 1000
) -> Network:
    """Train the block labeller on up to ``max_pages`` unlabelled ``pages`` (``page_id``, ``html``).

    Executors infer labels for each sampled page's blocks and augment it with four synthetic layouts of its
    paragraphs. A fixed number of filler-text layouts is always added, so empty input still produces a model.
    Pages are deduplicated by ``page_id``, with nulls treated as a single id.
    """
    sample = sample_by_key(pages.select("page_id", "html"), "page_id", max_pages)
    deduplicated = sample.groupBy(xxhash64("page_id").alias("seed")).agg(
        F.max("html").alias("html")
    )
    serialized = sorted(
        deduplicated.mapInArrow(
            _generate_training_sequences, "vectors binary, labels binary"
        ).collect()
    )
    sequences = [
        (
            np.frombuffer(vectors, np.float16)
            .reshape(-1, VECTOR_SIZE)
            .astype(np.float32),
            np.frombuffer(labels, np.int8),
        )
        for vectors, labels in serialized
    ]
    for seed in range(FILLER_LAYOUTS):
        sequences += build_training_windows(
            *generate_synthetic_page(_FILLER, Random(seed))
        )
    rng = np.random.default_rng(0)
    network = init_network(VECTOR_SIZE, dense=32, hidden=16, random=rng)
    train(network, sequences, updates, rng)
    return network


def extract_main_text(labeller: Network, html: Column | str = "html") -> Column:
    """Extract the blocks classified as main text from each full page, in order, separated by blank lines.

    Pages that are null, empty or have no main text produce an empty string. Identical pages produce identical text.
    Blocks equally likely to be boilerplate or main text are dropped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        pages = [parse_leaf_blocks(page_html) for page_html in decode_texts(html_batch)]
        offsets = counts_to_offsets(np.array([len(blocks) for blocks in pages]))
        is_main = (
            compute_logits(
                labeller, vectorize_blocks(list(chain.from_iterable(pages))), offsets
            )
            > 0
        )
        main_blocks = (
            compress(blocks, is_main[start:]) for blocks, start in zip(pages, offsets)
        )
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    return apply_text_udf(extract, html, "string", piece_bytes=1 << 20)
