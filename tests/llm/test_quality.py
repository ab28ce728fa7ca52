"""Tests for exact quality counts and per-group thresholds. The low-quality text in these tests is synthetic."""

import collections
import math
import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows, collect_rows
from tightknit.llm.quality import SIGNALS, filter_quality, evaluate_quality
from tightknit.llm.sketches import (
    RELATIVE_ACCURACY,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)

pytestmark = pytest.mark.concurrent


def test_counts_match_brute_force(either):
    rng = random.Random(0)
    fragments = ["a", "b", "é", "😀", "#", "<|>", " ", " ", " ", "\n", "\n", "\r", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(60)] + [
        "a\na\n \n \na \na",
        prose(19, 0),
        prose(20, 0),
    ]
    texts += [f"{prose(15, 1)} {prose(n, n)} {prose(15, 1)}" for n in (69, 70)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = collect_rows(
        evaluate_quality(create_df(either, rows)).select(
            "doc_id", *metric_columns, "kept"
        )
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        [(row[0], *brute_force.quality_counts(row[1])) for row in rows],
    )
    assert {row[-2:] for row in actual} <= {
        (True, False),
        (False, False),
        (False, True),
    }


def test_thresholds_are_computed_per_group(either):
    def make_symbol_heavy_text(seed):
        return prose(50, seed).replace(" ", "* ")

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in prose(50, seed).split())

    rows = [(n, prose(50, n), "aa", "prose") for n in range(200)]
    rows += [(n, make_symbol_heavy_text(n), "aa", None) for n in range(200, 255)]
    rows += [(n, make_long_word_text(n), "bb", "prose") for n in range(300, 355)]
    rows += [
        (400, make_long_word_text(400), "bb", "small"),
        (401, prose(50, 401), None, "small"),
    ]
    outliers = [
        (500, make_symbol_heavy_text(500), "aa", "prose"),
        (501, make_long_word_text(501), "aa", "small"),
        (502, prose(50, 502), "bb", "prose"),
        (503, prose(50, 503).upper(), "cc", "small"),
        (200, make_symbol_heavy_text(200), "aa", "prose"),
    ]
    docs = create_df(either, rows + outliers)
    rejected_df = (
        evaluate_quality(docs)
        .where("NOT kept")
        .selectExpr("doc_id", "array_join(failed_signals, ' ')")
    )
    assert_same_rows(
        rejected_df,
        zip(
            [row[0] for row in outliers],
            "symbols word_length word_length capitals symbols".split(),
        ),
    )
    filtered_df = filter_quality(docs)
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), rows)
    assert_extra_columns_preserved(filtered_df)


def test_filter_decisions_match_exact_iqr_fences(spark):
    rng, rows = random.Random(1), []
    groups = [("aa", "s0"), ("aa", "s1"), ("aa", "few"), ("bb", "s0"), ("cc", "few")]
    for n, group in enumerate(rng.choices(groups, [20, 8, 1, 8, 1], k=800)):
        corrupt_word, corruption_rate = (
            rng.choice([str.upper, "{}#".format, "{}42".format, "{0}{0}{0}".format]),
            rng.random() ** 6,
        )
        words = prose(rng.randint(15, 70), n, group[0]).split()
        rows.append(
            (
                n,
                " ".join(
                    corrupt_word(word) if rng.random() < corruption_rate else word
                    for word in words
                ),
                *group,
            )
        )
    actual = evaluate_quality(create_df(spark, rows)).collect()
    ratios_by_scope = collections.defaultdict(list)
    base_passed_rows = [row for row in actual if not row.base_failed]
    for row in base_passed_rows:
        for scope in ((row.lang, row.source), (row.lang,), ()):
            ratios_by_scope[scope].append(
                [row[signal.count] / row[signal.per] for signal in SIGNALS]
            )
    sorted_ratios = {
        scope: [sorted(values) for values in zip(*ratios)]
        for scope, ratios in ratios_by_scope.items()
    }

    def is_within_fences(row, error_factor):
        """Check the row against IQR fences widened by ``error_factor`` times the maximum sketch error."""
        scope = next(
            scope
            for scope in ((row.lang, row.source), (row.lang,), ())
            if len(ratios_by_scope[scope]) >= 50
        )
        for signal, values in zip(SIGNALS, sorted_ratios[scope]):
            q1, q3 = (
                values[math.ceil(quantile * len(values)) - 1]
                for quantile in (0.25, 0.75)
            )
            margin = 3 * max(
                q3 - q1, signal.least_spread
            ) + error_factor * RELATIVE_ACCURACY * (4 * q3 + 3 * q1)
            value = row[signal.count] / row[signal.per]
            if value > q3 + margin or (signal.can_be_too_low and value < q1 - margin):
                return False
        return True

    unambiguous_rows = [
        row
        for row in base_passed_rows
        if is_within_fences(row, -1) == is_within_fences(row, 1)
    ]
    assert all(row.kept == is_within_fences(row, 0) for row in unambiguous_rows)
    assert (
        len(unambiguous_rows) > 0.98 * len(base_passed_rows)
        and sum(not row.kept for row in unambiguous_rows) > 50
    )


def test_merged_sketches_estimate_overall_quantiles(spark):
    rng = random.Random(0)
    values = [0.0] * 1500 + [rng.lognormvariate(0, 3) for _ in range(8500)]
    df = spark.createDataFrame(
        [(0, n % 7, value) for n, value in enumerate([*values, None])],
        "a int, b int, x double",
    )
    merged_sketches = merge_sketches(build_sketches(df, ["a", "b"], "x"), ["a"])
    assert_same_rows(merged_sketches, build_sketches(df, ["a"], "x"))
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    expected = [
        sorted(values)[math.ceil(quantile * len(values)) - 1]
        for quantile in quantiles.values()
    ]
    assert list(
        estimate_quantiles(merged_sketches, ["a"], **quantiles).first()
    ) == pytest.approx([0, len(values), *expected], rel=RELATIVE_ACCURACY)


def test_handles_empty_input(spark):
    assert filter_quality(create_df(spark, [])).collect() == []
