"""Boundary-value tests for arithmetic and date expressions."""

import math
from datetime import UTC, date, datetime

from tests.support.compare import assert_same_rows, collect_rows
from tightknit.functions.numbers import n_pairs, decimal_binomial
from tightknit.functions.times import utc_date, utc_month, utc_week


def test_binomials_are_exact_beyond_64_bits(spark):
    counts = [*range(13), *range(10**12, 10**12 + 6)]
    actual = spark.createDataFrame(zip(counts), "n bigint").select(
        "n", decimal_binomial("n", 2), decimal_binomial("n", 3)
    )
    assert_same_rows(actual, [(n, math.comb(n, 2), math.comb(n, 3)) for n in counts])


def test_n_pairs_avoids_intermediate_overflow(spark):
    counts = [0, 1, 2**32 - 1, 2**32]
    actual = spark.createDataFrame(zip(counts), "n bigint").select(n_pairs("n"))
    assert_same_rows(actual, [(math.comb(n, 2),) for n in counts])


def test_date_functions_ignore_session_time_zone_and_handle_pre_epoch_timestamps(large):
    timestamps_df = large.createDataFrame(
        [(datetime(1969, 11, 30, 23, 59, 59, 999_999, tzinfo=UTC),)], "at timestamp"
    )
    actual = timestamps_df.select(utc_date("at"), utc_week("at"), utc_month("at"))
    assert collect_rows(actual) == [
        (date(1969, 11, 30), date(1969, 11, 24), date(1969, 11, 1))
    ]
