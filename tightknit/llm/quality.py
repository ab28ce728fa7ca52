"""Quality filters with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German for its long words and forum posts for their symbols. Instead,
each signal gets a quantile sketch per language and source, and a document fails if it falls far outside the quartiles
of its own group. Unlike a fixed percentile, these outlier (Tukey) fences reject nothing in a clean group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    make_text_udf,
    unused_column_name,
    with_struct_fields,
    workspace,
)
from tightknit.llm.kernels.text_stats import COUNT_COLUMNS, count_texts
from tightknit.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from tightknit.plans.joins import NO_SKEW, find_hot_keys, lookup, stage_counts
from tightknit.plans.staging import SizedFrame, stage


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two counts.

    ``least_spread`` is a floor on the interquartile range, for when the quartiles coincide (e.g. most values are 0).
    """

    name: str
    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, can_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
    QualitySignal("digits", "n_digits", "word_chars", 0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.08),
)

_BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
_GROUP_KEYS = ["lang", "source"]


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return counts, ``base_failed``, ``failed_signals`` and ``kept`` for each ``(doc_id, text, lang, source)`` row.

    A text fails the base check if it has fewer than 20 words (including null text) or over 30% of its words are in
    repeated windows. These texts are excluded when computing thresholds. Any other text is kept unless a signal is
    more than ``iqr_multiplier`` interquartile ranges outside its group's quartiles; values exactly on a fence pass.
    Groups smaller than ``min_documents`` fall back to the quartiles of their language, then of the corpus.

    A null language or source is treated as an empty string. Duplicate rows are all counted, and other columns are
    ignored. Empty input returns no rows. Texts are never truncated, so a task needs memory of about 20 times the
    text size.
    """
    count_udf = make_text_udf(
        count_texts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", *_GROUP_KEYS
    ).withColumns(_row_key())
    with workspace(docs.sparkSession) as retain:
        doc_stats = (
            with_struct_fields(keyed_docs, count_udf("text"))
            .drop("text")
            .withColumn("base_failed", F.expr(_BASE_FAILURE_CONDITION))
        )
        doc_stats = stage(doc_stats).df
        fences = _compute_outlier_fences(doc_stats, iqr_multiplier, min_documents)
        hot_groups = find_hot_keys(fences.select(*_GROUP_KEYS, "n_docs"), "n_docs")
        with_fences = lookup(
            doc_stats,
            fences.select(*_GROUP_KEYS, "fences"),
            _GROUP_KEYS,
            "left",
            hot_groups,
        )
        failed_signals = F.array_compact(
            F.array(*[F.when(_is_outlier(signal), signal.name) for signal in SIGNALS])
        )
        evaluated = with_fences.select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            failed_signals.alias("failed_signals"),
            *_GROUP_KEYS,
            *DOC_KEY,
        )
        return retain(
            evaluated.withColumn(
                "kept", F.expr("NOT base_failed AND size(failed_signals) = 0")
            )
        )


def filter_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    key_aliases = {name: unused_column_name(docs, name) for name in _row_key()}
    with workspace(docs.sparkSession) as retain:
        rejected_keys = stage(
            evaluate_quality(docs, iqr_multiplier, min_documents)
            .where("NOT kept")
            .select(*key_aliases)
            .distinct()
        )
        keyed_docs = docs.withColumns(
            {key_aliases[name]: column for name, column in _row_key().items()}
        )
        accepted_docs = lookup(
            keyed_docs,
            rejected_keys.renamed(key_aliases),
            list(key_aliases.values()),
            "left_anti",
            NO_SKEW,
        )
        return retain(accepted_docs.drop(*key_aliases.values()))


def _row_key() -> dict[str, Column]:
    return doc_key_columns() | {
        name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _GROUP_KEYS
    }


def _compute_outlier_fences(
    doc_stats: DataFrame, iqr_multiplier: float, min_documents: int
) -> SizedFrame:
    """Return ``(lang, source, n_docs, fences)``, where ``fences`` maps each signal to ``low`` and ``high`` bounds."""
    signal_columns = [signal.value.alias(signal.name) for signal in SIGNALS]
    signal_values = (
        doc_stats.where("NOT base_failed")
        .select(*_GROUP_KEYS, *signal_columns)
        .unpivot(_GROUP_KEYS, None, "signal", "value")
    )
    sketches = stage(
        build_sketches(signal_values, [*_GROUP_KEYS, "signal"], "value")
    ).df

    def estimate_quartiles(name: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = estimate_quantiles(
            merge_sketches(sketches, keys), keys, lower=0.25, upper=0.75
        )
        return quartiles.select(
            *keys,
            F.when(F.col("n") >= min_count, F.struct("lower", "upper")).alias(name),
        )

    resolved_quartiles = (
        estimate_quartiles("of_group", [*_GROUP_KEYS, "signal"], min_documents)
        .join(
            estimate_quartiles("of_language", ["lang", "signal"], min_documents),
            ["lang", "signal"],
        )
        .join(estimate_quartiles("of_corpus", ["signal"], 0), "signal")
        .selectExpr(
            *_GROUP_KEYS,
            "signal",
            "coalesce(of_group, of_language, of_corpus) AS quartiles",
        )
    )
    min_iqr_by_signal = F.create_map(
        *[
            F.lit(part)
            for signal in SIGNALS
            for part in (signal.name, signal.least_spread)
        ]
    )
    lower = F.col("quartiles.lower")
    upper = F.col("quartiles.upper")
    margin = iqr_multiplier * F.greatest(
        upper - lower, min_iqr_by_signal[F.col("signal")]
    )
    fence = F.struct(
        "signal",
        F.struct((lower - margin).alias("low"), (upper + margin).alias("high")),
    )
    fences = resolved_quartiles.groupBy(*_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(fence)).alias("fences")
    )
    group_sizes = doc_stats.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("n_docs"))
    return stage_counts(group_sizes.join(fences, _GROUP_KEYS, "left"), "n_docs")


def _is_outlier(signal: QualitySignal) -> Column:
    fence = F.col("fences")[signal.name]
    too_high = signal.value > fence["high"]
    return (
        too_high | (signal.value < fence["low"]) if signal.can_be_too_low else too_high
    )
