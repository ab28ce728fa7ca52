"""Ranked lexical search using pipelined term partitioning.

Each term is assigned to one pipeline stage, its *owner*. Queries (*items*) are batched into *bundles*, whose sparse
accumulators are passed from stage to stage. Each stage cogroups the bundles with its postings and adds their integer
score contributions. See Moffat, Webber, Zobel and Baeza-Yates, "A pipelined architecture for distributed text query
evaluation" (2007).

Rare terms are processed first, so the shuffled accumulators stay sparse. The last stage handles the terms found in
nearly every document and selects the top documents locally. Bundles are partitioned by *shard*, a bounded range of
documents, so neither a frequent term nor a query that matches everything can overload a task.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with only A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import make_text_udf, workspace
from tightknit.llm.kernels.postings import (
    BM25Scorer,
    index_shard,
    update_accumulators,
    select_top_documents,
    term_lists,
)
from tightknit.llm.kernels.words import text_chunks
from tightknit.plans.joins import (
    NO_SKEW,
    fits_broadcast,
    find_hot_keys,
    lookup,
    repartition_for_compute,
    stage_counts,
)
from tightknit.plans.ranking import number_rows, top_per_group
from tightknit.plans.staging import SizedFrame, stage
from tightknit.settings import BLOCK_SIZE

SHARD_BYTES = 8 << 20

# Width of the weight range assigned to each owner. An owner's terms are about seven times rarer than the next one's.
_WEIGHTS_PER_OWNER = 2000

_ROUTING_KEYS = ["shard", "bundle"]


@dataclass(frozen=True)
class TermIndex:
    """A sharded inverted index. Documents are identified by ``slot``, their offset within the shard.

    ``postings`` is ``(shard, term, slots, counts)`` and ``shards`` is ``(shard, doc_ids, lengths)``. ``n_docs`` is the
    number of documents with at least one term, and ``n_terms`` is the total number of term occurrences.
    """

    postings: DataFrame
    shards: DataFrame
    n_docs: int
    n_terms: int


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    count: int = 10,
    k1: float = 0.8,
    b: float = 0.9,
    n_owners: int = 4,
) -> DataFrame:
    """Index ``(doc_id, text)`` rows and run a one-off search for the ``(item_id, text)`` queries.

    If the query terms are few enough to broadcast, only their postings are stored, which does not affect the result.
    See ``index_documents`` and ``search_index``.
    """
    with workspace(docs.sparkSession) as retain:
        query_terms = stage(_extract_item_terms(items).select("term").distinct())
        term_filter = (
            query_terms.df.toArrow()["term"].combine_chunks()
            if fits_broadcast(query_terms)
            else None
        )
        return retain(
            search_index(
                index_documents(docs, term_filter), items, count, k1, b, n_owners
            )
        )


def index_documents(
    docs: DataFrame, term_filter: pa.Array | None = None, shard_bytes: int = SHARD_BYTES
) -> TermIndex:
    """Build a full-text inverted index of ``(doc_id, text)`` rows without a shuffle.

    If ``term_filter`` is given, postings are stored only for those terms. Every row is a document, including
    duplicates and rows with a null id. Null texts and texts without terms are excluded from the index and its
    statistics. A shard holds up to ``shard_bytes`` of text plus one final document, for which a task needs memory of
    about 20 times the text size. Other columns are ignored.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast([term_filter])

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task's shards are committed together, so a retry can safely produce different shard boundaries.
        for shard, chunk in enumerate(
            text_chunks(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from index_shard(chunk, shard, *broadcast_filter.value)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    index_rows = stage(
        texts.mapInArrow(
            index_partition,
            "shard long, term string, slots array<int>, counts array<int>, doc_ids array<long>",
        ),
        n_docs=F.expr("coalesce(sum(array_size(doc_ids)), 0)"),
        n_terms=F.expr(
            "coalesce(sum(if(term IS NULL, aggregate(counts, 0L, (so_far, n) -> so_far + n), 0)), 0)"
        ),
    )
    postings = index_rows.df.where("term IS NOT NULL").drop("doc_ids")
    shards = index_rows.df.where("term IS NULL").selectExpr(
        "shard", "doc_ids", "counts AS lengths"
    )
    return TermIndex(
        postings, shards, index_rows.metrics["n_docs"], index_rows.metrics["n_terms"]
    )


def search_index(
    index: TermIndex,
    items: DataFrame,
    count: int = 10,
    k1: float = 0.8,
    b: float = 0.9,
    n_owners: int = 4,
) -> DataFrame:
    """Return the top ``count`` documents for each ``(item_id, text)`` query as ``(item_id, rank, doc_id, score)``.

    Scores are BM25 in exact integer arithmetic, so they do not depend on summation order. Given N documents with L
    terms in total, a term with document frequency df has weight ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A
    document of n terms has length norm ``m = 100 - 100b + 100b * n * N div L``, and each distinct query term with
    term frequency tf adds ``w * (10^9 * tf div (1000 * tf + 10 * k1 * m))``. ``k1`` is rounded to one decimal place
    and ``b`` to two.

    Only positive scores are returned, so a query without terms or an empty index produces no rows. Ties are broken by
    ascending ``doc_id``, nulls last. Rows with the same ``item_id``, including null, are merged into one query.
    ``n_owners`` and the bundle size (``spark.tightknit.blockSize``) only affect the execution plan.
    """
    if count < 1 or n_owners < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            "count and n_owners must be positive, k1 not negative, and b between 0 and 1"
        )
    spark = items.sparkSession
    scorer = BM25Scorer(index.n_docs, index.n_terms, round(10 * k1), round(100 * b))
    bundle_size = BLOCK_SIZE.get(spark)
    with workspace(spark) as retain:
        item_terms = stage(_extract_item_terms(items)).df
        item_numbers = stage(
            number_rows(item_terms.select("key").distinct(), ["key"], "item")
        )
        terms = _assign_term_owners(index, n_owners)
        requests = _build_term_requests(
            lookup(item_terms, item_numbers, ["key"]), terms, bundle_size
        )
        hot_terms = find_hot_keys(terms.select("term", "n_shards"), "n_shards")

        def cogroup_with_postings(bundles: DataFrame, owner: int):
            postings = lookup(
                index.postings,
                requests.where(F.col("owner") == owner),
                ["term"],
                hot=hot_terms,
            )
            postings = postings.select(
                *[F.col(name).alias(name) for name in _ROUTING_KEYS],
                "weight",
                "askers",
                "slots",
                "counts",
            )
            return (
                repartition_for_compute(bundles, *_ROUTING_KEYS)
                .groupBy(*_ROUTING_KEYS)
                .cogroup(
                    repartition_for_compute(postings, *_ROUTING_KEYS).groupBy(
                        *_ROUTING_KEYS
                    )
                )
            )

        bundles = _init_accumulators(index.shards, item_numbers.n_rows, bundle_size)
        schema = bundles.schema.toNullable()
        for owner in range(n_owners - 1):
            bundles = cogroup_with_postings(bundles, owner).applyInArrow(
                lambda acc, postings: update_accumulators(acc, postings, scorer), schema
            )
        candidates = cogroup_with_postings(bundles, n_owners - 1).applyInArrow(
            lambda acc, postings: select_top_documents(acc, postings, scorer, count),
            "item long, doc_id long, score long",
        )
        top_docs = top_per_group(
            candidates, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], count
        )
        results = lookup(top_docs, item_numbers, ["item"], hot=NO_SKEW)
        return retain(
            stage(
                results.selectExpr("key.item_id", "place AS rank", "doc_id", "score")
            ).df
        )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return distinct ``(key, term)`` rows. The key wraps ``item_id`` in a struct to make joins null-safe."""
    terms = make_text_udf(term_lists, "array<string>")(F.make_valid_utf8("text"))
    tokenized = items.select(F.struct("item_id").alias("key"), terms.alias("terms"))
    return tokenized.select("key", F.explode("terms").alias("term")).distinct()


def _assign_term_owners(index: TermIndex, n_owners: int) -> SizedFrame:
    """Return ``(term, weight, owner, n_shards)``, based on each term's document frequency across all shards."""
    term_stats = index.postings.groupBy("term").agg(
        F.sum(F.size("slots")).alias("df"), F.count("*").alias("n_shards")
    )
    weight = F.floor(1000 * F.ln(F.lit(2.0 * index.n_docs + 2) / (2 * F.col("df") + 1)))
    owner = F.greatest(n_owners - 1 - F.floor(weight / _WEIGHTS_PER_OWNER), F.lit(0))
    return stage_counts(
        term_stats.select(
            "term", weight.alias("weight"), owner.alias("owner"), "n_shards"
        ),
        "n_shards",
    )


def _build_term_requests(
    item_terms: DataFrame, terms: SizedFrame, bundle_size: int
) -> SizedFrame:
    """Group query terms by bundle, returning ``(term, bundle, askers, weight, owner)``.

    A bundle's id is the number of its first item. ``askers`` lists the items containing the term as offsets from it.
    """
    item_offsets = item_terms.selectExpr(
        "term",
        f"item - item % {bundle_size} AS bundle",
        f"int(item % {bundle_size}) AS place",
    )
    requests = item_offsets.groupBy("term", "bundle").agg(
        F.collect_list("place").alias("askers")
    )
    return stage(lookup(requests, terms.select("term", "weight", "owner"), ["term"]))


def _init_accumulators(shards: DataFrame, n_items: int, bundle_size: int) -> DataFrame:
    """Create an empty accumulator row for each shard and bundle.

    ``slots`` and ``scores`` are flattened arrays in which item ``i`` occupies the next ``sizes[i]`` entries.
    """
    bundles = shards.selectExpr(
        "*", f"explode(sequence(0L, {n_items}, {bundle_size})) AS bundle"
    )
    return bundles.where(F.col("bundle") < n_items).selectExpr(
        "shard AS shard",
        "bundle",
        "doc_ids",
        "lengths",
        f"array_repeat(0, int(least({bundle_size}, {n_items} - bundle))) AS sizes",
        "CAST(array() AS array<int>) AS slots",
        "CAST(array() AS array<long>) AS scores",
    )
