"""Packing tokenised documents into training sequences with little padding.

``tokenize_and_split`` splits documents into tokenised pieces, ``pack`` assigns each piece to a
sequence, and ``assemble_sequences`` builds the sequences.
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from paytally.llm.chunks import (
    Columns,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from paytally.llm.corpus import deduplicate_by_id, select_texts
from paytally.llm.cutting_stock import choose_length_classes, plan_bins
from paytally.llm.groups import with_rank
from paytally.llm.tokens import encoder_for
from paytally.session import materialize_as_table

SEQUENCE_CAPACITY = 2048
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = ("_class", "_first_rank", "_ranks", "_per_sequence", "_first_sequence")


def get_tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Null or empty text yields one piece containing only ``end_id``. Rows with a null id are dropped,
    and the rest are deduplicated by id.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, which is broadcast to the executors.

    Returns:
        ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    tokenize_chunk = partial(
        _tokenize_and_split_chunk,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
    )
    return map_chunks(
        select_texts(deduplicate_by_id(docs)), tokenize_chunk, _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, max_classes: int = 256
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset`` within it.

    Sequence ids are consecutive from 0. Only the length histogram, at most ``capacity`` rows, is
    collected to the driver, where a cutting-stock plan sets the number of sequences per pattern.
    Pieces are ranked within each length class, and each pattern is assigned a range of ranks.
    Ranking by a hash of the id spreads adjacent documents across sequences deterministically.

    Args:
        max_classes: Maximum number of length classes (rows of the linear program). If there are
            more distinct lengths, a piece may take the slot of a slightly longer one.
    """
    materialized_pieces = materialize_as_table(pieces)
    histogram = (
        materialized_pieces.groupBy("length").count().toArrow().sort_by("length")
    )
    lengths = histogram["length"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    classes = choose_length_classes(lengths, counts, max_classes)
    class_ids = np.searchsorted(classes, lengths)
    demand = np.bincount(class_ids, counts, len(classes)).astype(np.int64)

    spark = pieces.sparkSession
    class_lookup = spark.createDataFrame(
        pa.table({"length": lengths, "_class": class_ids})
    )
    slots = spark.createDataFrame(
        _build_slot_table(plan_bins(classes, demand, capacity), len(classes))
    )
    classified_pieces = materialized_pieces.join(
        broadcast(class_lookup), "length"
    ).select(
        "doc_id", "start", "length", "_class", xxhash64("doc_id", "start").alias("_lot")
    )
    ranked_pieces = with_rank(
        classified_pieces, "_class", ["_lot", "doc_id", "start"], "_rank"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "doc_id", "start"
    )
    assignments = (
        ranked_pieces.join(broadcast(slots), "_class")
        .where("_rank >= _first_rank AND _rank < _first_rank + _ranks")
        .withColumn(
            "sequence_id",
            expr("_first_sequence + (_rank - _first_rank) div _per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("doc_id", "start", "sequence_id", "offset")
    )
    return materialized_pieces.drop("sequence_id", "offset").join(
        assignments, ["doc_id", "start"]
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one row per sequence with its unpadded ``ids``, ``length`` and ordered ``pieces``."""
    piece = struct("offset", "doc_id", "start", "length", "ids")
    pieces = col("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        .select(
            "sequence_id",
            aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            "length",
            transform(pieces, lambda x: x.dropFields("ids")).alias("pieces"),
        )
    )


def _tokenize_and_split_chunk(
    chunk: pa.RecordBatch, definition: Broadcast, capacity: int, end_id: int
) -> Columns:
    encoded = encoder_for(definition.value).encode(chunk["text"])
    token_ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    )
    doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-doc_tokens // capacity)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(np.repeat(doc_tokens, piece_counts) - starts, capacity)
    return {
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
        "start": starts,
        "length": lengths,
        "doc_tokens": np.repeat(doc_tokens, piece_counts),
        "ids": to_binary_array(
            lengths_to_offsets(4 * lengths), token_ids.astype("<u4", copy=False)
        ),
    }


def _build_slot_table(plan: list[tuple[np.ndarray, int]], num_classes: int) -> pa.Table:
    """Map each pattern and length class to the range of piece ranks assigned to its sequences."""
    rows = []
    next_rank = np.zeros(num_classes, np.int64)
    next_sequence_id = 0
    for pattern, num_bins in plan:
        for class_id in np.flatnonzero(pattern):
            rows.append(
                (
                    class_id,
                    next_rank[class_id],
                    num_bins * pattern[class_id],
                    pattern[class_id],
                    next_sequence_id,
                )
            )
        next_rank += num_bins * pattern
        next_sequence_id += num_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )
