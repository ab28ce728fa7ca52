"""Find spelling variants (words at edit distance 1) by traversing tries of the vocabulary for all words in parallel.

A search state ``(word, position, node, edits)`` has consumed ``position`` code points of its word and reached a trie
node, which is identified by its prefix. At each level, the states are joined with that level's edges. A state that
ends on another word with exactly one edit is a match. The implementation is pure Spark SQL and uses no hashing.

Three optimizations limit the frontier size and the number of levels:

- Words one edit apart share either their first or their second half (Mihov and Schulz, 2004). Each word length
  therefore has a forward and a reversed trie, and states start halfway down, skipping the highest-fanout levels.
- Each pair is searched in one direction only: by deleting from the longer word or substituting a lower code point.
- The tries are path-compressed, so a word needs one level per branching node on its path, regardless of its length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.edges import explode_both_directions
from tightknit.llm.frames import workspace
from tightknit.plans.joins import NO_SKEW, lookup, repartition_for_compute, union
from tightknit.plans.staging import SizedFrame, release_staged_tables, stage

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# There is one trie per word length (``size``) and direction (``backwards``).
_TRIE_NODE_KEYS = ["backwards", "size", "node"]


def extract_letter_runs(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, lowercasing only A-Z.

    Texts are never truncated. Null or empty text produces no rows, and input rows are not deduplicated.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def group_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, min_ratio: int = 10
) -> DataFrame:
    """Map words to their canonical spellings, returning ``(word, form, root, n, n_near, form_n)``.

    The input has one row per occurrence of a ``word``; other columns are ignored. Only non-null words with at least
    ``min_length`` code points and a count ``n`` of at least ``min_count`` are considered. ``n_near`` is the number of
    these that are one edit away from the word (see ``find_single_edit_pairs``).

    ``form`` is the most frequent such neighbor, with ties going to the first in code point order, and ``form_n`` is
    its count. Both are null unless it occurs at least ``min_ratio`` times as often as the word. ``root`` is the word
    at the end of the chain of ``form`` links. Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with workspace(occurrences.sparkSession) as retain:
        words = stage(counts.where(F.col("n") >= min_count))
        # A word has at most a few neighbors per position and letter, so the join key is not skewed.
        edges = find_single_edit_pairs(words.df).select(
            explode_both_directions(word=("a", "b"), near=("b", "a"))
        )
        candidates = lookup(
            edges, words.renamed({"word": "near", "n": "near_n"}), ["near"], hot=NO_SKEW
        )
        best_candidate = F.min(
            F.when(F.isnotnull("near"), F.struct(-F.col("near_n"), "near", "near_n"))
        ).alias("best")
        word_stats = union([words.df, candidates]).groupBy("word")
        word_stats = word_stats.agg(
            F.max("n").alias("n"), F.count("near").alias("n_near"), best_candidate
        )
        preferred_form = F.when(
            F.col("best.near_n") >= min_ratio * F.col("n"), F.col("best")
        )
        forms = stage(
            word_stats.withColumns(
                {"form": preferred_form["near"], "form_n": preferred_form["near_n"]}
            ).drop("best")
        ).df
        with_roots = lookup(
            forms, _resolve_roots(forms), ["word"], "left", NO_SKEW
        ).withColumn("root", F.coalesce("root", "word"))
        return retain(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return one ``(a, b)`` row per pair of ``word`` values at Levenshtein distance 1, measured in code points.

    ``a`` is the longer word or, for equal lengths, the one that sorts last. Null, empty and duplicate words are ignored.
    """
    is_final = F.length("node") == F.col("size")
    pair_exprs = [
        "if(backwards, reverse(word), word) AS a",
        "if(backwards, reverse(node), node) AS b",
    ]
    with workspace(words.sparkSession) as retain:
        states, pairs, to_release = (
            _build_initial_states(
                stage(
                    repartition_for_compute(words.select("word"), "word").distinct()
                ).df
            ),
            [],
            [],
        )
        while True:
            edges = stage(_build_trie_edges(states))
            level = stage(
                _advance_states(lookup(states, edges, _TRIE_NODE_KEYS)),
                n_open=F.count_if(~is_final),
            )
            # An unconsumed trailing code point counts as a deletion.
            matches = level.df.where(
                is_final & F.expr("edits + length(word) - position = 1")
            )
            pairs.append(stage(matches.selectExpr(*pair_exprs)).df)
            release_staged_tables(edges, *to_release)
            if not level.metrics["n_open"]:
                return retain(union(pairs).distinct())
            states, to_release = level.df.where(~is_final), [level]


def _build_initial_states(words: DataFrame) -> DataFrame:
    """Start each word halfway down the forward and reversed tries for its own length and for one less."""
    return (
        words.selectExpr(
            "stack(2, false, word, true, reverse(word)) AS (backwards, word)"
        )
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .where("size > 0")
        .selectExpr(
            "*", "least(int((size + int(backwards)) div 2), size - 1) AS position"
        )
        .selectExpr(
            "backwards",
            "size",
            "left(word, position) AS node",
            "word",
            "position",
            "0 AS edits",
        )
    )


def _build_trie_edges(states: DataFrame) -> DataFrame:
    """Build one level of ``(backwards, size, node, label)`` edges from the unedited states of each trie's own words."""
    exact_states = states.where("edits = 0 AND length(word) = size").withColumn(
        "rest", F.expr("substr(word, position + 1)")
    )
    branches = exact_states.groupBy(*_TRIE_NODE_KEYS, F.substring("rest", 1, 1))
    suffix_bounds = branches.agg(
        F.min("rest").alias("low"), F.max("rest").alias("high")
    )
    return suffix_bounds.select(
        *_TRIE_NODE_KEYS, _common_prefix("low", "high").alias("label")
    )


def _common_prefix(low: str, high: str) -> Column:
    """Return the longest common prefix of two strings with the same length and first character.

    Most pairs are identical or differ at the second character, so those cases are checked first.
    """
    mismatches = f"zip_with(split({low}, ''), split({high}, ''), (x, y) -> x <> y)"
    return F.expr(
        f"""CASE WHEN {low} = {high} THEN {low} WHEN left({low}, 2) <> left({high}, 2) THEN left({low}, 1)
                 ELSE left({low}, int(array_position({mismatches}, true)) - 1) END"""
    )


def _advance_states(transitions: DataFrame) -> DataFrame:
    """Advance states along edges whose ``label`` matches the next characters, exactly or using the one allowed edit.

    An edit can always be deferred to the first mismatch, so a state traverses an edge in at most one way.
    """
    length_diff = "(length(word) - size)"
    segment, extended_segment = (
        f"substr(word, position + 1, length(label) + {extra})"
        for extra in ("0", length_diff)
    )
    matches_with_edit = f"edits = 0 AND ({length_diff} = 1 OR label < {segment}) AND levenshtein({extended_segment}, label, 1) = 1"
    return transitions.where(f"{segment} = label OR ({matches_with_edit})").selectExpr(
        "backwards",
        "size",
        "concat(node, label) AS node",
        "word",
        f"position + length(label) + if({segment} = label, 0, {length_diff}) AS position",
        f"if({segment} = label, edits, 1) AS edits",
    )


def _resolve_roots(forms: DataFrame) -> SizedFrame:
    """Return ``(word, root)`` for words that have a form, using pointer jumping to double the hops on each pass."""
    pointers = stage(forms.where("form IS NOT NULL").selectExpr("word", "form AS root"))
    while True:
        next_hops = pointers.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = lookup(pointers.df.select("word", "root"), next_hops, ["root"], "left")
        updated = joined.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        previous = pointers
        pointers = stage(updated, n_moved=F.count_if("moved"))
        release_staged_tables(previous)
        if not pointers.metrics["n_moved"]:
            return pointers.select("word", "root")
