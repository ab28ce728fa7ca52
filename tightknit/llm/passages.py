"""Exact passage deduplication using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues such that any two positions both fall in the set after a
common shift of less than ``period``. Two identical windows therefore share an *anchor* of ``window - period + 1`` words
that starts on the cover in both texts. Only anchors are hashed and shuffled for the whole corpus, at 4 of every 13
positions by default. Repeated anchors are extended to their surrounding windows, and only those windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.llm.frames import (
    DOC_KEY,
    join_by_document,
    select_keyed_texts,
    make_text_udf,
    unused_column_name,
    with_struct_fields,
    workspace,
)
from tightknit.llm.kernels.anchors import cut_windows, extend_anchors, hash_anchors
from tightknit.plans.joins import NO_SKEW, lookup
from tightknit.plans.staging import SizedFrame, stage

_OCCURRENCE_SCHEMA = "key long, check int, id long, tag long, position int, repeats boolean, is_repeated boolean"
_DEDUPLICATED_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove from ``text`` every window of words that also starts earlier in the same text or in a lower ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (the removed ranges of word positions).
    Input windows are compared by 96-bit hash, without normalisation. Remaining text keeps its whitespace. A null
    text has no words and stays null. Null ids sort last, different texts with the same id are ordered by hash, and
    duplicate rows count as one document. Empty input returns no rows. Texts are processed in full, and a task needs
    memory of about twenty times a text's size. Existing columns with the three output names are replaced; others pass
    through. ``period`` does not affect the result.
    """
    if not 1 <= period <= window:
        raise ValueError("period must be between 1 and window")
    texts = select_keyed_texts(docs).drop("doc_id")
    with workspace(docs.sparkSession) as keep:
        anchor_runs = _collect_position_runs(
            _find_repeated_anchors(texts, window, period), reach=period
        )
        duplicate_runs = _collect_position_runs(
            _find_duplicate_windows(
                lookup(texts, anchor_runs, DOC_KEY, hot=NO_SKEW), window, period
            ),
            reach=window,
        )
        keep(duplicate_runs.df)
    runs_col = unused_column_name(docs, "marks")
    dedup_udf = make_text_udf(partial(cut_windows, window=window), _DEDUPLICATED_SCHEMA)
    return with_struct_fields(
        join_by_document(docs, duplicate_runs.renamed({"marks": runs_col})),
        dedup_udf("text", runs_col),
    ).drop(runs_col)


def difference_cover(period: int) -> list[int]:
    """Build a small difference cover modulo ``period``, greedily picking the residue that adds the most differences."""
    cover, differences = [0], {0}

    def get_new_differences(candidate: int) -> set[int]:
        return {
            sign * (candidate - member) % period for member in cover for sign in (1, -1)
        } - differences

    while len(differences) < period:
        best = max(
            range(period), key=lambda candidate: len(get_new_differences(candidate))
        )
        differences |= get_new_differences(best)
        cover.append(best)
    return sorted(cover)


def _find_repeated_anchors(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return all occurrences of anchors that appear more than once."""
    anchors = _extract_occurrences(
        texts,
        partial(
            hash_anchors, window=window, period=period, cover=difference_cover(period)
        ),
    )
    anchors = anchors.selectExpr(
        "key", *DOC_KEY, "position", "repeats OR is_repeated AS known"
    )
    return anchors.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where(
        "known OR n > 1"
    )


def _find_duplicate_windows(
    candidate_texts: DataFrame, window: int, period: int
) -> DataFrame:
    """Return all but the first occurrence of each window around a repeated anchor."""
    windows = _extract_occurrences(
        candidate_texts, partial(extend_anchors, window=window, period=period)
    )
    rank = F.rank().over(
        Window.partitionBy("key", "check").orderBy(*DOC_KEY, "position")
    )
    return windows.withColumn("rank", rank).where("repeats OR rank > 1")


def _extract_occurrences(texts: DataFrame, kernel: Callable) -> DataFrame:
    """Sort each partition by document key and apply ``kernel``.

    Sorting lets the kernel identify the first occurrence in a chunk and keeps chunking deterministic on task retries.
    """
    return texts.sortWithinPartitions(*DOC_KEY).mapInArrow(kernel, _OCCURRENCE_SCHEMA)


def _collect_position_runs(occurrences: DataFrame, reach: int) -> SizedFrame:
    """Return ``(id, tag, marks)``, merging each document's positions into runs with gaps of at most ``reach``."""
    positions = occurrences.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("position")).alias("places")
    )
    runs = positions.selectExpr(
        *DOC_KEY,
        f"filter(places, (place, i) -> coalesce(place - get(places, i - 1) > {reach}, true)) AS first",
        f"filter(places, (place, i) -> coalesce(get(places, i + 1) - place > {reach}, true)) AS last",
    )
    return stage(runs.select(*DOC_KEY, F.arrays_zip("first", "last").alias("marks")))
