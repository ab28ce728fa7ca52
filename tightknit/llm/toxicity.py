"""Toxicity scoring with a classifier regularized by counterfactual logit pairing.

Abusive text often names the group it targets, so a naive classifier learns to flag any mention of that group. To
counter this, each labeled sentence that names a group is paired with the same sentence about each comparable group,
and the squared difference of their logits is added to the loss. See Garg et al., "Counterfactual fairness in text
classification through robustness" (2019).

The model is a sparse logistic regression on word and stem features. Their weights are non-negative, so no particular
word can be added to mask toxicity; only text length, which makes incidental matches more likely, can lower a score.
Sampling, term substitution, feature extraction and scoring run in Spark. The weights are fitted on the driver, using a
sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import make_text_udf, workspace
from tightknit.llm.kernels.arrays import (
    from_lists,
    segment_offsets,
    segment_ids,
    segment_sums,
    to_lists,
    to_structs,
)
from tightknit.llm.kernels.cues import cue_differences, cues_of
from tightknit.llm.kernels.logistic import LogisticProblem, SparseMatrix, sigmoid
from tightknit.llm.kernels.words import text_chunks
from tightknit.plans.joins import repartition_for_compute
from tightknit.plans.staging import stage

# Terms for groups of people, one category per line. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "he she they",
        "man woman person",
        "men women people",
        "male female transgender nonbinary",
        "gay lesbian bisexual queer straight homosexual heterosexual",
        "muslim christian jewish hindu buddhist sikh catholic atheist",
        "muslims christians jews hindus buddhists sikhs catholics atheists",
        "black white asian african arab european hispanic indigenous",
        "american chinese french german indian mexican nigerian russian turkish",
        "immigrants refugees foreigners citizens",
        "blind deaf disabled elderly young",
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes and weights of the features with non-zero weight, plus the weights of the two ``_length_features``."""

    hashes: np.ndarray
    weights: np.ndarray
    length_weights: np.ndarray


def train_toxicity_model(
    labeled_docs: DataFrame,
    identities: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.5,
    max_rows: int = 200_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit the classifier to ``(text, toxic)`` rows. Labels other than 0 and 1, and other columns, are ignored.

    Full texts are sampled by hash, up to ``max_rows`` rows and ``max_bytes`` bytes in total, with half of each limit
    per label. Both classes are weighted equally in the loss. Null text is treated as empty, and texts are deduplicated
    per label. ``pairing`` is the penalty on each counterfactual pair and ``sparsity`` is the penalty on the weights,
    both relative to the weight of one toxic example. If there are no toxic examples, the model scores every text as 0.
    """
    if pairing < 0 or sparsity <= 0:
        raise ValueError("pairing must not be negative, and sparsity must be positive")
    with workspace(labeled_docs.sparkSession):
        sample = stage(
            _sample_by_label(labeled_docs, max_rows // 2, max_bytes // 2),
            n_toxic=F.count_if("toxic"),
        )
        if not (n_toxic := sample.metrics["n_toxic"]):
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros(0), np.array([-np.inf, 0])
            )
        pair_diffs = _compute_feature_differences(
            generate_counterfactuals(sample.df, identities)
        )
        diff_hashes, diff_sizes = from_lists(pair_diffs["hashes"])
        # Only use features from toxic examples or pair differences; any other feature could only increase the loss.
        vocabulary = pd.Index(
            np.union1d(_collect_feature_hashes(sample.df.where("toxic")), diff_hashes)
        )
        examples = _encode_features(sample.df, vocabulary)

    blocks, row_offset = [], 0
    for batch in examples.to_batches(max_chunksize=500):
        (columns, sizes), (values, _) = from_lists(batch["columns"]), from_lists(
            batch["values"]
        )
        blocks.append(
            SparseMatrix(
                (row_offset + segment_ids(sizes)).astype(np.int32),
                columns.to_numpy(),
                values.to_numpy(),
            )
        )
        row_offset += len(batch)
    diff_values, _ = from_lists(pair_diffs["values"])
    blocks.append(
        SparseMatrix(
            row_offset + segment_ids(diff_sizes),
            vocabulary.get_indexer(diff_hashes.to_numpy()),
            diff_values.to_numpy(),
        )
    )

    is_toxic = examples["toxic"].to_numpy()
    length_features = _length_features(examples["n_words"].to_numpy())
    sample_weights = np.where(is_toxic, 1, n_toxic / max(sample.n_rows - n_toxic, 1))
    problem = LogisticProblem(
        blocks,
        len(vocabulary),
        length_features,
        is_toxic,
        sample_weights,
        pairing * pair_diffs["count"].to_numpy(),
        sparsity,
    )
    weights, length_weights = problem.solve()
    return ToxicityModel(
        vocabulary.values[weights > 0], weights[weights > 0], length_weights
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) columns without a shuffle.

    The score depends only on the full ``text``, and a task needs memory of about 100 times the text size. Null text
    is treated as empty. Existing ``score`` and ``predicted`` columns are overwritten; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.hashes, model.weights, model.length_weights)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        hashes, weights, length_weights = broadcast_model.value
        features = cues_of(texts, pd.Index(hashes))
        feature_logits = segment_sums(
            weights[features.columns] * features.values, segment_offsets(features.sizes)
        )
        return pa.array(
            sigmoid(
                feature_logits
                + (_length_features(features.n_words) * length_weights).sum(axis=1)
            )
        )

    scored = docs.withColumn(
        "score", make_text_udf(score_batch, "double")(F.make_valid_utf8("text"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    docs: DataFrame, identities: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return lowercase ``(sentence, swapped)`` pairs by replacing one identity term in each sentence of ``text``.

    Each term that a sentence contains as a whole word produces one row per other term in the same category.
    """
    categories = [[term.lower() for term in category] for category in identities]
    if not all(term.isalpha() for category in categories for term in category):
        raise ValueError("an identity term must be one word of letters")
    letter = r"[\p{L}\p{M}]"
    categories = F.array(*map(F.lit, categories)).cast("array<array<string>>")
    mentioned_terms = F.array_intersect(
        F.regexp_extract_all("sentence", F.lit(f"{letter}+"), 0), F.flatten(categories)
    )
    comparable_terms = F.flatten(
        F.filter(categories, lambda category: F.array_contains(category, F.col("term")))
    )
    term_pattern = F.concat(F.lit(f"(?<!{letter})"), "term", F.lit(f"(?!{letter})"))
    return (
        docs.select(
            F.explode(F.split(F.lower("text"), r"(?<=[.!?]) |\n")).alias("sentence")
        )
        .withColumn("term", F.explode(mentioned_terms))
        .withColumn(
            "other", F.explode(F.array_except(comparable_terms, F.array("term")))
        )
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, F.col("other")).alias("swapped"),
        )
    )


def _sample_by_label(
    labeled_docs: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``(tag, toxic, text)`` for each label's lowest-hash distinct texts, within the row and byte limits."""
    label = F.col("toxic").cast("double")
    examples = labeled_docs.where(label.isin(0, 1)).select(
        label.cast("boolean"), F.make_valid_utf8("text").alias("text")
    )
    examples = examples.fillna("").selectExpr(
        "xxhash64(text) AS tag", "toxic", "text", "octet_length(text) AS size"
    )
    examples = examples.where(F.col("size") <= max_bytes)
    sizes = stage(examples.drop("text").distinct()).df
    is_sampled = F.lit(False)
    for has_label in (F.col("toxic"), ~F.col("toxic")):
        candidates = sizes.where(has_label).orderBy("tag").limit(max_rows).toArrow()
        if n_sampled := np.searchsorted(
            np.cumsum(candidates["size"].to_numpy()), max_bytes, side="right"
        ):
            is_sampled |= has_label & (
                F.col("tag") <= candidates["tag"][n_sampled - 1].as_py()
            )
    return repartition_for_compute(
        examples.where(is_sampled).drop("size").distinct(), "tag", n_rows=2 * max_rows
    )


def _compute_feature_differences(pairs: DataFrame) -> pa.Table:
    """Return the distinct feature differences of the counterfactual pairs as ``(hashes, values, count)``.

    Most pairs share their difference with other pairs and are aggregated into the same row.
    """
    difference = make_text_udf(
        cue_differences, "hashes array<long>, values array<double>"
    )("sentence", "swapped")
    diff_counts = (
        pairs.select(difference.alias("gap"))
        .groupBy("gap.hashes", "gap.values")
        .count()
    )
    return diff_counts.orderBy("hashes", "values").toArrow()


def _collect_feature_hashes(sample: DataFrame) -> np.ndarray:
    def extract_hashes(batches):
        return (
            pa.record_batch({"hash": cues_of(chunk["text"]).hashes.values})
            for chunk in text_chunks(batches)
        )

    return (
        sample.select("text")
        .mapInArrow(extract_hashes, "hash long")
        .distinct()
        .toArrow()["hash"]
        .to_numpy()
    )


def _encode_features(sample: DataFrame, vocabulary: pd.Index) -> pa.Table:
    """Encode texts as sparse ``(toxic, n_words, columns, values)`` rows, in an order independent of partitioning."""
    broadcast_vocabulary = sample.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        features = cues_of(texts, broadcast_vocabulary.value)
        columns, values = (
            to_lists(flat, segment_offsets(features.sizes))
            for flat in (features.columns, features.values)
        )
        return to_structs(n_words=features.n_words, columns=columns, values=values)

    features = make_text_udf(
        encode, "n_words long, columns array<int>, values array<float>"
    )("text")
    encoded = (
        sample.select("tag", "toxic", features.alias("cues"))
        .select("tag", "toxic", "cues.*")
        .toArrow()
    )
    broadcast_vocabulary.destroy()
    return encoded.sort_by([("tag", "ascending"), ("toxic", "ascending")])


def _length_features(n_words: np.ndarray) -> np.ndarray:
    """Return an intercept and a log-scaled length (in hundreds of words) for each text."""
    return np.column_stack([np.ones(len(n_words)), np.log2(1 + n_words / 100)])
