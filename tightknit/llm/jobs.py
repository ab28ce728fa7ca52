"""Job entry points. Each runs one corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.llm.embeddings import embedding_groups
from tightknit.llm.extraction import extract_main_text
from tightknit.llm.frames import DOC_KEY, workspace
from tightknit.llm.jaccard import jaccard_groups
from tightknit.llm.language import identify_language, train_language_model
from tightknit.llm.mixing import MixtureConfig, mix_sources
from tightknit.llm.packing import pack_pieces, tokenize_pieces, tokenizer_path
from tightknit.llm.passages import remove_repeated_passages
from tightknit.llm.pitman_yor import score_texts, train_bigrams
from tightknit.llm.quality import evaluate_quality
from tightknit.llm.search import search_documents
from tightknit.llm.spelling import group_spelling_variants, extract_letter_runs
from tightknit.llm.tables import read_corpus_table
from tightknit.llm.toxicity import train_toxicity_model, score_toxicity
from tightknit.llm.urls import apply_url_rules, create_rule_table
from tightknit.plans.joins import NO_SKEW, lookup
from tightknit.plans.staging import measure_table

TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Half of the tokens come from the open web and the rest from two curated domains. Half of each domain is English.
TRAINING_MIXTURE = MixtureConfig(
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "books",
        "src4": "news",
        "src5": "news",
        "src6": "news",
    },
    weights={
        ("web",): 5,
        ("books",): 3,
        ("news",): 2,
        ("web", "en"): 3,
        ("books", "en"): 3,
        ("news", "en"): 3,
    },
    max_epochs=3,
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "margin"
    )


def jaccard_join(
    spark: SparkSession,
    data_dir: str,
    width: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate group by exact Jaccard similarity of word shingles.

    ``count_links`` adds each document's direct link count, which requires comparing all pairs in a duplicate cluster.
    """
    groups = jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), width, threshold, count_links
    )
    return groups.drop("kept", *DOC_KEY)


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    deduplicated = remove_repeated_passages(docs, window)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack document chunks into as few token sequences as possible and return each chunk's position."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and flag the one to keep in each group."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"), threshold)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained on the 90% that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    with workspace(spark) as keep:
        model = train_bigrams(docs.where(~held_out))
        scores = keep(score_texts(docs, model))
    scores = scores.withColumns(
        {
            "held_out": held_out,
            "train_tokens": F.lit(model.summary.n_tokens).cast("long"),
        }
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with one row per document for each epoch that uses it."""
    mixed = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def lexical_search(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Retrieve the top documents for each benchmark item by BM25, e.g. to trace benchmark contamination."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, count)


def toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the 80% of labels that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = measure_table(
        read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    model = train_toxicity_model(lookup(docs, labels, ["doc_id"], hot=NO_SKEW))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 7, min_ratio: int = 10
) -> DataFrame:
    """Map each repeated long word to its likely correct spelling, a much more frequent word at edit distance 1."""
    occurrences = extract_letter_runs(
        read_corpus_table(spark, data_dir, "documents"), min_length
    )
    return group_spelling_variants(occurrences, min_length, min_ratio=min_ratio)


def packing_layout(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's tokens with a checksum to avoid shuffling them."""
    chunks = tokenize_pieces(docs, tokenizer_path(TOKENIZER, tokenizer_dir), capacity)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
