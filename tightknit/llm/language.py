"""Language identification by word-based backoff.

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word backs
off to its longest known character n-grams. The prediction is the language with the highest mean word score. See
Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language identification" (2016).

The model is a sparse table of all observed words and n-grams, for any number of languages. A small model is broadcast,
so texts are scored without a shuffle. For a large model, only the most frequent words are broadcast and the rest are
scored through joins. Both strategies sum the same integers, so their results are identical.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import (
    make_text_udf,
    unused_column_name,
    with_struct_fields,
    workspace,
)
from tightknit.llm.kernels.backoff import (
    UNIT,
    VOCABULARY_BYTES,
    WORD,
    FeatureGains,
    count_features,
    count_words,
    feature_lists,
    predict_languages,
    sum_gains,
)
from tightknit.plans.joins import (
    NO_SKEW,
    fits_broadcast,
    find_hot_keys,
    lookup,
    stage_counts,
    union,
)
from tightknit.plans.staging import SizedFrame, stage
from tightknit.settings import BROADCAST_BYTES

# Pseudocount for an unseen feature, relative to the language with the highest total count for that order.
UNSEEN_COUNT = 0.5

# Size of one ``FeatureGains`` entry: a feature hash, a language index and a gain.
_ENTRY_BYTES = 16

# Maximum cells in a task's word-by-language matrix. A text has at most one distinct word per three bytes.
_TASK_CELLS = 20_000_000

_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"
_SUMS_SCHEMA = (
    "n_words long, sums array<long>, open array<struct<word: string, n: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and staged ``(order, feature, language, gain)`` rows; ``language`` indexes the names."""

    languages: list[str]
    entries: SizedFrame
    max_order: int

    @property
    def orders(self) -> list[int]:
        """Feature orders in backoff sequence: whole words, then n-grams from longest to shortest."""
        return [WORD, *range(self.max_order, 0, -1)]


def train_language_model(labelled: DataFrame, max_order: int = 5) -> LanguageModel:
    """Train a model by counting all words and n-grams in ``(text, lang)`` rows, without pruning.

    Rows with a null in either column are ignored, and empty input gives a model with no languages. Duplicate rows are
    counted each time. Features are identified by 64-bit hashes.
    """
    rows = labelled.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    words = _sum_counts(
        rows.mapInArrow(count_words, "lang string, word string, n long")
    )
    feature_counter = partial(count_features, max_order=max_order)
    with workspace(labelled.sparkSession, VOCABULARY_BYTES) as keep:
        counts = stage(
            _sum_counts(
                words.mapInArrow(
                    feature_counter, "lang string, order int, feature long, n long"
                )
            )
        ).df
        totals = stage(counts.groupBy("lang", "order").agg(F.sum("n").alias("total")))
        if totals.n_bytes > BROADCAST_BYTES.default:
            raise ValueError(
                f"lang has some {totals.n_rows // (max_order + 1)} values, which cannot all be languages"
            )
        languages = sorted(
            row.lang for row in totals.df.where(F.col("order") == WORD).collect()
        )
        scales = totals.df.selectExpr(
            "lang",
            "order",
            "dense_rank() OVER (ORDER BY lang) - 1 AS language",
            f"max(total) OVER (PARTITION BY order) / total / {UNSEEN_COUNT}D AS scale",
        )
        gains = counts.join(F.broadcast(scales), ["lang", "order"])
        entries = stage(
            gains.selectExpr(
                "order",
                "feature",
                "language",
                f"int(log10(n * scale) / {UNIT}) AS gain",
            )
        )
        keep(entries.df)
    return LanguageModel(languages, entries, max_order)


def identify_language(
    docs: DataFrame, model: LanguageModel, n_frequent: int = 1_000_000
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin``, computed from the full ``text`` and no other column.

    ``score`` is the predicted language's normalised per-word likelihood: near 1 for monolingual text, and
    ``1 / len(languages)`` for uninformative text. ``margin`` is its lead over the second-best language in log10 per
    word, which is 0 for uninformative text regardless of the number of languages. Ties are broken by language name.
    Texts that are null or have no letters get ``und`` and zeros, as do all texts if the model has no languages. A task
    needs memory of about twenty times a text's size, or its size times the number of languages if that is larger.
    Empty input returns no rows. Existing columns with the three output names are replaced; others pass through.

    If the model exceeds the broadcast limit, up to ``n_frequent`` entries are still broadcast. This setting affects
    only the query plan, not the result.
    """
    if _ENTRY_BYTES * model.entries.n_rows > BROADCAST_BYTES.get(docs.sparkSession):
        return _identify_by_joins(docs, model, n_frequent)
    gains_bc = _broadcast_gains(model.entries.df, model)
    languages = model.languages
    orders = model.orders

    def identify(texts: pa.Array) -> pa.Array:
        totals = sum_gains(
            texts, FeatureGains(*gains_bc.value), orders, list_open=False
        )
        return predict_languages(
            totals.field("sums"), totals.field("n_words"), languages
        )

    return with_struct_fields(
        docs,
        make_text_udf(identify, _PREDICTION_SCHEMA, _chunk_bytes(model))(
            F.make_valid_utf8("text")
        ),
    )


def _identify_by_joins(
    docs: DataFrame, model: LanguageModel, max_entries: int
) -> DataFrame:
    """Identify languages by summing frequent-word gains map-side and joining to get the gains of all other words."""
    languages = model.languages
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    gains_bc = _broadcast_gains(_select_frequent_words(model, max_entries), model)

    def sum_frequent_gains(texts: pa.Array) -> pa.Array:
        return sum_gains(texts, FeatureGains(*gains_bc.value), [WORD], list_open=True)

    with workspace(docs.sparkSession, VOCABULARY_BYTES) as keep:
        frequent_sums = make_text_udf(
            sum_frequent_gains, _SUMS_SCHEMA, _chunk_bytes(model)
        )(F.make_valid_utf8("text"))
        texts = stage(
            with_struct_fields(
                docs.select("text", key.alias("key")), frequent_sums
            ).drop("text")
        ).df
        rare_words = texts.select("key", F.inline("open")).withColumn(
            "name", F.xxhash64("word")
        )
        counts = stage_counts(rare_words.groupBy("name", "word").count(), "count")
        gains = _compute_word_gains(counts.select("name", "word"), model)
        rare_words = lookup(
            rare_words.drop("word"),
            gains,
            ["name"],
            hot=find_hot_keys(counts.select("name", "count"), "count"),
        )
        partial_sums = [
            texts.selectExpr(
                "key",
                "1 AS copies",
                "n_words",
                "posexplode_outer(sums) AS (language, gain)",
            ),
            rare_words.selectExpr("key", "n", "inline(gains)").selectExpr(
                "key", "language", "n * gain AS gain"
            ),
        ]
        # Duplicate texts share a key and contribute identical gains, so divide the sums by the number of copies.
        sums = union(partial_sums).groupBy("key", "language")
        sums = sums.agg(
            F.sum("copies").alias("copies"),
            F.max("n_words").alias("n_words"),
            F.sum("gain").alias("gain"),
        )
        gain_list = F.expr(
            "collect_list(struct(language, gain DIV copies AS gain)) FILTER (WHERE language IS NOT NULL)"
        )
        sums = sums.groupBy("key", "copies", "n_words").agg(
            F.sort_array(gain_list)["gain"].alias("sums")
        )
        predict_udf = F.arrow_udf(
            lambda sums, n_words: predict_languages(sums, n_words, languages),
            _PREDICTION_SCHEMA,
        )
        predictions = stage_counts(
            sums.select(
                "key", "copies", predict_udf("sums", "n_words").alias("verdict")
            ),
            "copies",
        )
        keep(predictions.df)

    temp_names = {name: unused_column_name(docs, name) for name in ("key", "verdict")}
    predictions, (key_col, prediction_col) = (
        predictions.renamed(temp_names),
        temp_names.values(),
    )
    hot_keys = find_hot_keys(predictions.select(key_col, "copies"), "copies")
    joined = lookup(
        docs.withColumn(key_col, key),
        predictions.select(key_col, prediction_col),
        [key_col],
        hot=hot_keys,
    )
    return with_struct_fields(joined, F.col(prediction_col)).drop(
        key_col, prediction_col
    )


def _select_frequent_words(model: LanguageModel, max_entries: int) -> DataFrame:
    """Select all entries of the top words by maximum gain, in whole buckets of 0.01, up to ``max_entries`` rows."""
    words = model.entries.df.where(F.col("order") == WORD)
    bucketed = words.selectExpr(
        "*", f"max(gain) OVER (PARTITION BY feature) DIV {round(0.01 / UNIT)} AS step"
    )
    histogram = bucketed.groupBy("step").count().orderBy(F.desc("step")).toArrow()
    top_buckets = histogram["step"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_entries
    ]
    return bucketed.where(
        F.col("step") >= int(top_buckets[-1]) if len(top_buckets) else F.lit(False)
    )


def _compute_word_gains(words: SizedFrame, model: LanguageModel) -> SizedFrame:
    """Return ``(name, gains)`` for distinct ``(name, word)`` rows, joining still-unmatched words once per order."""
    gain_list = F.collect_list(F.struct("language", "gain")).alias("gains")
    features = stage(model.entries.df.groupBy("order", "feature").agg(gain_list))
    results = []
    for order in model.orders:
        hashes = make_text_udf(partial(feature_lists, order=order), "array<long>")(
            "word"
        )
        word_features = words.df.withColumn("hashes", hashes).select(
            "name", F.explode("hashes").alias("feature")
        )
        feature_gains = features.where(F.col("order") == order).select(
            "feature", "gains"
        )
        if order != WORD and not fits_broadcast(feature_gains):
            word_features = stage(word_features).df
        matched = lookup(
            word_features,
            feature_gains,
            ["feature"],
            hot=NO_SKEW if order == WORD else None,
        )
        sums = matched.selectExpr(
            "name", "posexplode(gains) AS (place, entry)"
        ).groupBy("name", "entry.language")
        sums = sums.agg(
            F.sum("entry.gain").alias("gain"),
            F.count_if(F.col("place") == 0).alias("n_known"),
        )
        word_totals = sums.groupBy("name").agg(
            gain_list, F.sum("n_known").alias("n_known")
        )
        mean_expr = "struct(own.language AS language, own.gain DIV n_known AS gain)"
        results.append(
            stage(
                word_totals.selectExpr(
                    "name", f"transform(gains, own -> {mean_expr}) AS gains"
                )
            )
        )
        words = stage(
            lookup(words.df, results[-1].select("name"), ["name"], "left_anti", NO_SKEW)
        )
        if not words.n_rows:
            break
    n_rows = sum(result.n_rows for result in results)
    n_bytes = sum(result.n_bytes for result in results)
    return SizedFrame(union(result.df for result in results), n_rows, n_bytes)


def _broadcast_gains(entries: DataFrame, model: LanguageModel):
    """Broadcast ``entries`` as the fields of a ``FeatureGains``. The caller must ensure they are small enough."""
    table = entries.select("feature", "language", "gain").toArrow()
    sort_indices = np.argsort(table["feature"].to_numpy())
    columns = [column.to_numpy()[sort_indices] for column in table.columns]
    return entries.sparkSession.sparkContext.broadcast((*columns, len(model.languages)))


def _chunk_bytes(model: LanguageModel) -> int:
    return min(VOCABULARY_BYTES, 3 * _TASK_CELLS // max(len(model.languages), 1))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))
