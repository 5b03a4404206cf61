"""Packing tokenized documents into as few training sequences as possible.

Tasks tokenize the documents and split them into pieces. Only a histogram of piece lengths is collected
to the driver, where the corpus is solved as one bin packing problem (see ``bin_packing``). Each piece is
then assigned a slot by its rank among pieces of the same length, so no task needs all the pieces.
"""

import itertools
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rooftop_analytics.llm.bin_packing import Pattern, plan_bins
from rooftop_analytics.llm.rows import sanitise_text, unnest_columns, nest_columns
from rooftop_analytics.llm.tokenizer import TokenizerFile
from rooftop_analytics.llm.words import iter_chunks, set_default_arrow_batch_size
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import (
    broadcast_object,
    checkpoint,
    materialize_to_parquet,
)

CAPACITY = 2048

_PIECES_SCHEMA = "piece int, start long, length long, token_ids binary"
_PIECE_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_slots",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    separator_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    A document is encoded as its token ids followed by ``separator_id``. It is split only if it exceeds
    the capacity: the first piece holds the remainder and the rest are full. The columns are ``doc_id``,
    ``piece`` (0-based), ``start`` (in the document), ``length``, ``token_ids`` (little-endian unsigned
    32-bit), ``sequence_id`` (0-based) and ``offset`` (in the sequence, which has no gaps).

    A null or empty text yields only the separator. Every row is packed, even with a null or duplicate id.
    The placement of equal-length pieces depends on the input partitioning, but the number of
    sequences does not. Empty input returns no rows. Other columns are ignored.
    """
    return assign_to_sequences(
        split_documents(
            docs, tokenizer_file, capacity, separator_id, id_column, text_column
        ),
        capacity,
    )


def split_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    separator_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and split documents as in ``pack_documents``, without assigning the pieces to sequences."""
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    set_default_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_object(docs.sparkSession, TokenizerFile(tokenizer_file))
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitise_text(text_column).alias("text")
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECES_SCHEMA)])
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, separator_id, schema.names),
        schema,
    )


def assign_to_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any rows with a ``length`` from 1 to ``capacity``."""
    materialized = materialize_to_parquet(
        nest_columns(pieces, length=col("length").cast("long"))
        # Parquet estimates page size from earlier rows, so writing short pieces first would create huge pages.
        .sortWithinPartitions(desc("length")).withColumns(
            {"task": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    # Equal-length pieces have consecutive ids within a partition, so one offset converts them to global ranks.
    partition_stats = checkpoint(
        materialized.groupBy("length", "task").agg(
            count("*").alias("n"), F.min("number").alias("first")
        )
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding = zeroifnull(F.sum("n").over(preceding_window))
    rank_offsets = partition_stats.select(
        "length", "task", (n_preceding - col("first")).alias("shift")
    )

    histogram = dict(partition_stats.groupBy("length").sum("n").collect())
    assigned = (
        lookup_join(materialized, rank_offsets, ["length", "task"], "inner")
        .join(
            broadcast(
                _build_slot_table(pieces.sparkSession, plan_bins(histogram, capacity))
            ),
            "length",
        )
        .withColumn("slot", expr("number + shift - first_rank"))
        .filter("slot >= 0 AND slot < n_slots")
        .withColumn("sequence_id", expr("first_sequence + slot DIV per_sequence"))
        .withColumn("offset", expr("first_offset + slot % per_sequence * length"))
    )
    return unnest_columns(assigned, "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with unpadded ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _tokenize_and_split(
    tokenizer: Broadcast,
    capacity: int,
    separator_id: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.value.encode
    separator = separator_id.to_bytes(4, "little")
    for docs in (
        batch[chunk]
        for batch in batches
        if len(batch)
        for chunk in iter_chunks(batch["text"])
    ):
        doc_indices, pieces = [], []
        for doc_index, text in enumerate(docs["text"].to_pylist()):
            token_bytes = encode(text).astype("<u4", copy=False).tobytes() + separator
            split_points = [0, *reversed(range(len(token_bytes) // 4, 0, -capacity))]
            for piece_index, (start, end) in enumerate(
                itertools.pairwise(split_points)
            ):
                doc_indices.append(doc_index)
                pieces.append(
                    (piece_index, start, end - start, token_bytes[4 * start : 4 * end])
                )
        yield pa.record_batch(
            [
                docs["doc_id"].take(doc_indices),
                *map(pa.array, zip(*pieces), _PIECE_TYPES),
            ],
            names,
        )


def _build_slot_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Map each length's rank ranges to sequences. The table size, like the pattern count, is bounded by capacity."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for contents, n_sequences in patterns:
        offset = 0
        for length, per_sequence in contents:
            rows.append(
                (
                    length,
                    n_assigned[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
