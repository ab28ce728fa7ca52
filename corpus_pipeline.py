"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. See the operators' docstrings for the handling of nulls, ties and duplicate rows;
empty input produces empty output at every stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.llm.frames import workspace
from tightknit.llm.jaccard import drop_near_duplicates
from tightknit.llm.jobs import TRAINING_MIXTURE, packing_layout
from tightknit.llm.language import identify_language, train_language_model
from tightknit.llm.mixing import mix_sources
from tightknit.llm.passages import remove_repeated_passages
from tightknit.llm.tables import read_corpus_table
from tightknit.plans.staging import release_staged_tables, stage

# Minimum score margin between the top two languages, in log10 per word. Low enough to keep bilingual documents.
MIN_LANGUAGE_MARGIN = 0.01

# Sample at most one epoch so that mixing does not reintroduce duplicates. This requires a smaller budget.
MIXTURE = replace(TRAINING_MIXTURE, share=0.8, max_epochs=1)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill null ``lang`` values.

    The model is trained on the documents' own labels. Without labels, only documents with no letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_language(
        _select_with_row_struct(docs, "text"), model
    ).where(F.col("margin") >= MIN_LANGUAGE_MARGIN)
    return _expand_row_struct(identified_df, lang="coalesce(row.lang, lang_pred)")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and drop documents this leaves empty.

    ``n_chars`` is recomputed for shortened documents. All others, including null and empty ones, are unchanged.
    """
    deduplicated_df = remove_repeated_passages(
        _select_with_row_struct(docs, "doc_id", "text")
    ).where("n_removed = 0 OR n_removed < n_words")
    return _expand_row_struct(
        deduplicated_df,
        text="text",
        n_chars="if(n_removed > 0, length(text), row.n_chars)",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents according to ``MIXTURE``. Documents with no words are never sampled."""
    return _expand_row_struct(
        mix_sources(
            _select_with_row_struct(docs, "doc_id", "text", "lang", "source"), MIXTURE
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, returning one row per document piece."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is staged as Parquet and released once the next is written."""
    docs = read_corpus_table(spark, data_dir, "documents")
    staged_tables = []
    with workspace(spark) as retain_result:
        for _, stage_fn in STAGES:
            with workspace(spark) as retain_stage_output:
                table = stage(stage_fn(spark, docs, data_dir))
                docs = retain_stage_output(table.df)
            release_staged_tables(*staged_tables)
            staged_tables = [table]
        return retain_result(docs)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, so operator output cannot overwrite the originals."""
    return docs.select(*columns, F.struct("*").alias("row"))


def _expand_row_struct(df: DataFrame, **overrides: str) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing the fields in ``overrides`` with their SQL expressions."""
    row = F.col("row")
    for name, expression in overrides.items():
        row = row.withField(name, F.expr(expression))
    return df.select(row.alias("row")).select("row.*")
