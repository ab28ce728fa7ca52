"""Shared Spark helpers for the corpus operators: document keys, text UDFs and a scratch workspace.

``doc_id`` may be null or duplicated, so documents use a composite key: ``id`` (``doc_id`` with nulls ordered last)
and ``tag`` (a hash of the text). Rows with the same key are treated as one document and get the same results.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.llm.kernels.words import CHUNK_BYTES, text_slices
from tightknit.plans.joins import NO_SKEW, lookup
from tightknit.plans.staging import SizedFrame, scratch

DOC_KEY = ["id", "tag"]

_MAX_ID = (1 << 63) - 1
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps (session, config key) to (original value, overrides requested by active workspaces).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, list[int | bool]]] = {}
_conf_overrides_lock = threading.Lock()


def doc_key_columns() -> dict[str, Column]:
    """Return the column expressions for ``DOC_KEY``. Both are non-null."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "tag": F.xxhash64("text", F.isnull("text"), F.isnull("doc_id")),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, id, tag)``, dropping all other columns."""
    return docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        doc_key_columns()
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_document(
    docs: DataFrame, lookup_table: SizedFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to a table with one row per ``DOC_KEY``. Its value columns must not already exist in ``docs``."""
    join_keys = {key: unused_column_name(docs, key) for key in DOC_KEY}
    keyed = docs.withColumns(
        {join_keys[key]: column for key, column in doc_key_columns().items()}
    )
    return lookup(
        keyed, lookup_table.renamed(join_keys), list(join_keys.values()), how, NO_SKEW
    ).drop(*join_keys.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that processes about ``chunk_bytes`` of its first argument at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*[column[rows] for column in columns]) for rows in slices]
        )

    # Mark as nondeterministic so the optimiser does not inline the UDF into a later filter and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


@contextmanager
def workspace(
    spark: SparkSession, batch_bytes: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch`` context in which Spark also deletes each step's shuffle files once its table is written.

    Later steps read only the staged tables, so only one step's shuffle files are on disk at a time.
    ``batch_bytes`` caps the Arrow batch size for those steps, since executors hold several off-heap copies of a batch.
    """
    with ExitStack() as stack:
        stack.enter_context(_override_conf(spark, _SHUFFLE_CLEANUP_CONF, True))
        if batch_bytes:
            stack.enter_context(_override_conf(spark, _BATCH_BYTES_CONF, batch_bytes))
        yield stack.enter_context(scratch(spark))


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a session config value.

    Concurrent jobs on one session get the minimum requested value, and the last to exit restores the original.
    """
    with _conf_overrides_lock:
        original, overrides = _conf_overrides.setdefault(
            (spark, key), (spark.conf.get(key), [])
        )
        overrides.append(value)
        spark.conf.set(key, min(overrides))
    try:
        yield
    finally:
        with _conf_overrides_lock:
            overrides.remove(value)
            spark.conf.set(key, min(overrides, default=original))
            if not overrides:
                del _conf_overrides[spark, key]
