"""Intermediate tables that are written to the checkpoint directory and measured during the write.

A staged table truncates lineage, survives executor loss, and has a known size that is used to choose join
strategies.
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tightknit.plans.folders import make_unique_path, resolve_hadoop_path

_WORD_BYTES = 8
_staged_paths: ContextVar[list[str] | None] = ContextVar("staged_paths", default=None)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For each session, the number of active writes and the original value of the shuffle cleanup setting.
_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = threading.Lock()


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with guaranteed upper bounds on its row count and uncompressed size in bytes.

    ``n_rows`` is exact for a newly written table. ``metrics`` holds the other aggregates collected during the write.
    """

    df: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    staged_at: str | None = None

    def bounding(self, df: DataFrame) -> SizedFrame:
        """Apply these size bounds to a DataFrame that is known to be no larger."""
        return replace(self, df=df, staged_at=None)

    def select(self, *columns: Column | str) -> SizedFrame:
        return self.bounding(self.df.select(*columns))

    def where(self, condition: Column | str) -> SizedFrame:
        return self.bounding(self.df.where(condition))

    def renamed(self, names: Mapping[str, str]) -> SizedFrame:
        return self.bounding(
            self.df.toDF(*[names.get(column, column) for column in self.df.columns])
        )


def stage(df: DataFrame, **metrics: Column) -> SizedFrame:
    """Write an intermediate table. Keyword arguments define aggregates to compute in the same pass."""
    spark = df.sparkSession
    path = make_unique_path(spark, "stage")
    _register_for_cleanup(spark, path)
    return replace(write_measured(df, path, **metrics), staged_at=path)


def write_measured(df: DataFrame, path: str, **metrics: Column) -> SizedFrame:
    """Write a Parquet table, collect its size and metrics in the same pass, and read it back."""
    observation = Observation()
    with _eager_shuffle_cleanup(df.sparkSession):
        observed = df.observe(observation, *_build_metric_columns(df.schema, metrics))
        observed.write.mode("overwrite").option(
            "parquet.enable.dictionary", "false"
        ).parquet(path)
    return _to_sized_frame(
        df.sparkSession.read.schema(df.schema).parquet(path), observation.get
    )


def row_bytes(schema: StructType) -> Column:
    """Return an expression for the bytes that each row contributes to its table's measured size."""
    return F.expr(
        " + ".join(
            [
                f"{_WORD_BYTES}L",
                *[
                    _byte_size_sql(f"`{column.name}`", column.dataType)
                    for column in schema
                ],
            ]
        )
    )


def measure_table(df: DataFrame, **metrics: Column) -> SizedFrame:
    """Compute the size and metrics of an already materialised table in a single scan."""
    return _to_sized_frame(
        df, df.agg(*_build_metric_columns(df.schema, metrics)).first().asDict()
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes the tables staged within it on exit.

    Yields ``keep``, which retains the tables that a DataFrame reads and transfers them to the enclosing scope.
    Tables outside any scope are deleted when the application exits.
    """
    scope_paths: list[str] = []
    retained_dirs: set[str] = set()

    def keep(df: DataFrame) -> DataFrame:
        retained_dirs.update(file.split("/")[-2] for file in df.inputFiles())
        return df

    token = _staged_paths.set(scope_paths)
    try:
        yield keep
    finally:
        _staged_paths.reset(token)
        for path in scope_paths:
            if path.split("/")[-1] in retained_dirs:
                _register_for_cleanup(spark, path)
            else:
                _delete_staged_path(spark, path)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete the tables it staged, except those that its result reads."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch(spark) as keep:
            return keep(job(spark, *args, **kwargs))

    return wrapper


def release_staged_tables(*tables: SizedFrame) -> None:
    """Delete the given tables if they belong to the current ``scratch`` scope. Other tables are ignored."""
    scope_paths = _staged_paths.get() or []
    for table in tables:
        if table.staged_at in scope_paths:
            scope_paths.remove(table.staged_at)
            _delete_staged_path(table.df.sparkSession, table.staged_at)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    with _writers_lock:
        n_writes, original_value = _writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _writers[spark] = n_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _writers_lock:
            n_writes, original_value = _writers.pop(spark)
            if n_writes > 1:
                _writers[spark] = n_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _delete_staged_path(spark: SparkSession, staged_path: str) -> None:
    """Delete a directory that ``stage`` created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, staged_path)
    fs.delete(hadoop_path, True)


def _register_for_cleanup(spark: SparkSession, path: str) -> None:
    scope_paths = _staged_paths.get()
    if scope_paths is not None:
        scope_paths.append(path)
    else:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def _build_metric_columns(
    schema: StructType, metrics: Mapping[str, Column]
) -> list[Column]:
    size_metrics = {
        "n_rows": F.expr("count(*)"),
        "n_bytes": F.coalesce(F.sum(row_bytes(schema)), F.lit(0)),
    }
    return [
        aggregate.alias(name) for name, aggregate in {**size_metrics, **metrics}.items()
    ]


def _to_sized_frame(df: DataFrame, metric_values: Mapping[str, Any]) -> SizedFrame:
    return SizedFrame(
        df, metric_values["n_rows"], metric_values["n_bytes"], metric_values
    )


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression for the number of bytes that a value occupies in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                str(2 * _WORD_BYTES),
                *[
                    _byte_size_sql(f"{value}.`{subfield.name}`", subfield.dataType)
                    for subfield in kind
                ],
            ]
        )
    if isinstance(kind, ArrayType):
        element_size_sql = _byte_size_sql("entry", kind.elementType)
        if "entry" in element_size_sql:
            return f"{3 * _WORD_BYTES} + coalesce(aggregate({value}, 0L, (so_far, entry) -> so_far + {element_size_sql}), 0)"
        return f"{3 * _WORD_BYTES} + coalesce(array_size({value}), 0L) * ({element_size_sql})"
    return str(_WORD_BYTES)
