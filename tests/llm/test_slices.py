"""Tests that kernel results do not depend on slice boundaries, since large batches arrive as zero-copy slices."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_edge_case_rows, prose
from tightknit.llm.kernels.anchors import cut_windows
from tightknit.llm.kernels.arrays import segment_offsets, segment_sums, to_structs
from tightknit.llm.kernels.backoff import (
    WORD,
    FeatureGains,
    feature_lists,
    extract_features,
    sum_gains,
)
from tightknit.llm.kernels.cues import cue_differences, cues_of
from tightknit.llm.kernels.postings import term_lists
from tightknit.llm.kernels.shingles import profile_sets, shingle_lists
from tightknit.llm.kernels.text_stats import count_texts
from tightknit.llm.kernels.words import text_slices

TEXTS = pa.array(
    [
        *[prose(n, n) for n in range(20, 30)],
        *[row[1] for row in make_edge_case_rows()],
        prose(9, 9),
        prose(99, 99),
    ]
)
WORDS = pa.array(sorted(set(prose(900, 0, "bb").split())))
MARKS = pa.array(
    [[(1, 2)] if text and text.count(" ") > 15 else None for text in TEXTS.to_pylist()],
    pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})),
)


def summed_gains(texts):
    features = np.unique(extract_features(pa.array(prose(200, 0).split()), WORD)[0])
    indices = np.arange(len(features))
    gains = sum_gains(
        texts, FeatureGains(features, indices % 2, indices, 2), [WORD], list_open=True
    )
    n_open = gains.field("open").value_lengths()
    return to_structs(
        n_words=gains.field("n_words"), sums=gains.field("sums"), n_open=n_open
    )


def summed_cues(texts):
    cues = cues_of(texts)
    hash_sums = segment_sums(
        cues.hashes.values[cues.columns].view(np.uint64), segment_offsets(cues.sizes)
    )
    return to_structs(n_words=cues.n_words, hashes=hash_sums)


KERNELS = {
    "gains": (summed_gains, TEXTS),
    "features": (partial(feature_lists, order=3), WORDS),
    "shingles": (partial(shingle_lists, width=4), TEXTS),
    "profiles": (partial(profile_sets, width=4, threshold=Fraction(4, 5)), TEXTS),
    "cuts": (partial(cut_windows, window=5), TEXTS, MARKS),
    "counts": (count_texts, TEXTS),
    "terms": (term_lists, TEXTS),
    "cues": (summed_cues, TEXTS),
    "differences": (cue_differences, TEXTS, TEXTS[::-1]),
}


@pytest.mark.parametrize("n_bytes", [1, 500])
@pytest.mark.parametrize("name", KERNELS)
def test_sliced_results_match_full_batch(name, n_bytes):
    kernel, *columns = KERNELS[name]
    slices = text_slices(columns[0], n_bytes)
    actual = pa.concat_arrays(
        [kernel(*[column[row_slice] for column in columns]) for row_slice in slices]
    )
    actual.validate(full=True)
    assert len(slices) > 2 and actual.to_pylist() == kernel(*columns).to_pylist()
