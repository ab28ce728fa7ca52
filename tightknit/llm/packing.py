"""Pack documents into training sequences, using exact complements first and then best-fit bin packing.

Pieces of equal length are interchangeable, so a single plan is built from the corpus-wide length histogram, which has
at most ``capacity`` entries. Spark assigns row numbers within each length, and these map pieces to slots in the plan.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.llm.frames import workspace
from tightknit.llm.kernels.complements import Pattern, plan_sequences
from tightknit.llm.kernels.tokens import Encoder, tokenize_batches
from tightknit.plans.joins import NO_SKEW, lookup
from tightknit.plans.staging import stage
from tightknit.settings import get_shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers. A null
    or empty text yields only ``end_id``. Every row produces its own pieces, even with a null or duplicate id, and other
    columns are ignored. Empty input returns no rows. Texts are never truncated, and a task needs memory of about twenty
    times a text's size. The tokenizer file is only required on the driver.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(
        lambda batches: tokenize_batches(
            batches, Encoder(tokenizer_bc.value), capacity, end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows are packed separately. Existing
    columns with the two output names are replaced; others pass through. Raises ``ValueError`` if any ``length`` is null
    or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    with workspace(spark) as keep:
        rows = pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
        rows = stage(rows.withColumn("serial", F.monotonically_increasing_id())).df
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        histogram = dict(rows.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length between 1 and {capacity}"
            )
        # Safe to broadcast: each plan step exhausts or nearly exhausts a length, so capacity bounds the slot count.
        slots = F.broadcast(
            spark.createDataFrame(
                _build_slot_table(plan_sequences(histogram, capacity))
            )
        )
        joined = _add_row_numbers(rows, histogram).join(slots, "length")
        return keep(
            joined.where("number >= first_number AND number < end_number").selectExpr(
                "row.*",
                "first_sequence + (number - first_number) DIV each AS sequence_id",
                "first_offset + (number - first_number) % each * length AS offset",
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, doc_ids, offsets, ids)``: each sequence's tokens and document start offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.offset AS offsets", ids_expr
    )


def _build_slot_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Map row number ranges for each length to consecutive sequences. Column ``each`` is the pieces per sequence."""
    slots, assigned, n_sequences = [], Counter(), 0
    for pattern, n_repeats in plan:
        offset = 0
        for length, count in pattern:
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * n_repeats,
                    count,
                    n_sequences,
                    offset,
                )
            )
            assigned[length] += count * n_repeats
            offset += count * length
        n_sequences += n_repeats
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )


def _add_row_numbers(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add zero-based row numbers per length, salting frequent lengths into buckets of about 1/8 of a partition."""
    spark = df.sparkSession
    rows_per_bucket = sum(histogram.values()) // (8 * get_shuffle_partitions(spark)) + 1
    buckets = {
        "length": list(histogram),
        "n_stripes": [-(-n // rows_per_bucket) for n in histogram.values()],
    }
    buckets = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in buckets.items()}
        )
    )
    salted = df.join(F.broadcast(buckets), "length").withColumn(
        "stripe", F.expr("pmod(xxhash64(serial), n_stripes)")
    )
    bucket_sizes = salted.groupBy("length", "stripe").count()
    bucket_offsets = bucket_sizes.selectExpr(
        "length",
        "stripe",
        "sum(count) OVER (PARTITION BY length ORDER BY stripe) - count AS before",
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "stripe").orderBy("serial"))
        - 1
    )
    with_offsets = lookup(
        salted, stage(bucket_offsets), ["length", "stripe"], hot=NO_SKEW
    )
    return with_offsets.select(
        "length", "row", (F.col("before") + index_in_bucket).alias("number")
    )
