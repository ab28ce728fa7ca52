"""Mix sources to target weights by allocating token budgets over a tree of domains, languages and sources.

A leaf is one source in one language. Its documents are sampled in epochs, each with its own seeded random order, until
its token budget is met. Only the last epoch is partial. Its cutoff is found from token totals over range buckets of the
shuffle key, which avoids sorting a whole leaf or shuffling any text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tightknit.llm.frames import (
    doc_key_columns,
    make_text_udf,
    unused_column_name,
    workspace,
)
from tightknit.llm.kernels.words import Words
from tightknit.plans.joins import lookup
from tightknit.plans.staging import SizedFrame, stage

Leaf = tuple[str, str, str]


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` is keyed by ``(domain,)``, ``(domain, lang)`` or ``(domain, lang, source)``. Each weight defaults to 1
    and is relative to the sibling nodes that have documents. The budget is ``n_tokens`` if set, otherwise
    ``share`` times the input token count. No document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    n_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                [
                    self.n_tokens or 0,
                    self.share,
                    self.max_epochs,
                    *self.weights.values(),
                ]
            )
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig,
    tokens: Column | None = None,
    max_leaves: int = 200_000,
) -> DataFrame:
    """Sample ``(doc_id, text, lang, source)`` documents, one row per ``epoch``, adding ``domain`` and ``n_tokens``.

    ``tokens`` is a document's token count and defaults to its word count. Each leaf is sampled until its budget is
    met, so it overshoots by less than one document. A null language or source is treated as an empty string. Documents
    without tokens are excluded, duplicate rows are kept or dropped together, and texts are never truncated. Empty
    input returns no rows. Existing columns with the three output names are replaced; others pass through. The result
    is deterministic for a given seed and input, regardless of row order. The tree is planned in driver memory, so
    exceeding ``max_leaves`` raises ``ValueError``.
    """
    spark = docs.sparkSession
    count_words = make_text_udf(lambda texts: pa.array(Words(texts).counts), "long")
    tokens = count_words("text") if tokens is None else tokens.cast("long")
    leaf = F.struct(
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("lang", "source")
        ]
    )
    doc_hash = F.xxhash64(F.lit(mixture.seed), *doc_key_columns().values())
    with workspace(spark) as keep:
        doc_sizes = docs.select(
            leaf.alias("leaf"), doc_hash.alias("identity"), tokens.alias("n_tokens")
        )
        doc_sizes = stage(doc_sizes.where("n_tokens > 0")).df
        plans = _add_sampling_cutoffs(
            doc_sizes, _plan_leaves(doc_sizes, mixture, max_leaves)
        )
        keep(plans.df)

    key_col, plan_col, n_uses_col = (
        unused_column_name(docs, name) for name in ("leaf", "plan", "n_uses")
    )
    joined = lookup(
        docs.withColumn(key_col, leaf),
        plans.renamed({"leaf": key_col, "plan": plan_col}),
        [key_col],
    )
    full_epochs = F.col(plan_col)["full_epochs"]
    cutoff_key = F.col(plan_col)["last_draw"]
    in_last_epoch = F.coalesce(
        _shuffle_key(doc_hash, full_epochs) <= cutoff_key, F.lit(False)
    )
    return (
        joined.withColumn(n_uses_col, full_epochs + in_last_epoch.cast("int"))
        .where(F.col(n_uses_col) > 0)
        .withColumns({"domain": F.col(plan_col)["domain"], "n_tokens": tokens})
        .where("n_tokens > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col(n_uses_col) - 1)))
        .drop(key_col, plan_col, n_uses_col)
    )


def allocate_budgets(
    available: Mapping[Leaf, int], mixture: MixtureConfig
) -> dict[Leaf, int]:
    """Return the token budget for each ``(domain, lang, source)`` leaf, given its available tokens.

    A node's capacity is the sum over its leaves. A source's shortfall is therefore redistributed first to other
    sources in the same language, then to other languages, and finally to other domains.
    """
    children: dict[tuple, set[tuple]] = defaultdict(set)
    capacity: dict[tuple, int] = defaultdict(int)
    for node, n_tokens in available.items():
        usable_tokens = n_tokens * mixture.max_epochs
        while node:
            usable_tokens *= mixture.weights.get(node, 1) > 0
            capacity[node] += usable_tokens
            children[node[:-1]].add(node)
            node = node[:-1]

    total = (
        round(mixture.share * sum(available.values()))
        if mixture.n_tokens is None
        else mixture.n_tokens
    )
    budgets = {(): total}
    for parent in sorted(children, key=len):
        siblings = sorted(children[parent])
        weights = [Fraction(mixture.weights.get(node, 1)) for node in siblings]
        budgets |= zip(
            siblings,
            _allocate_proportionally(
                budgets[parent], weights, [capacity[node] for node in siblings]
            ),
        )
    return {leaf: budgets[leaf] for leaf in available}


def _allocate_proportionally(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split ``budget`` into integer shares proportional to ``weights``, redistributing any excess over capacity."""
    shares = [Fraction(0)] * len(weights)
    indices = sorted(
        (i for i, capacity in enumerate(capacities) if capacity),
        key=lambda i: capacities[i] / weights[i],
    )
    remaining_weight = sum(weights[i] for i in indices)
    for i in indices:
        shares[i] = min(capacities[i], budget * weights[i] / remaining_weight)
        budget = budget - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return [
        int(end) - int(start) for start, end in pairwise(accumulate(shares, initial=0))
    ]


def _plan_leaves(
    doc_sizes: DataFrame, mixture: MixtureConfig, max_leaves: int
) -> SizedFrame:
    """Return ``(leaf, domain, n_docs, full_epochs, remainder)``, where ``remainder`` is the partial epoch's budget."""
    totals = stage(
        doc_sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs")
        )
    )
    if totals.n_rows > max_leaves:
        raise ValueError(
            f"{totals.n_rows} pairs of language and source; merge sources or raise max_leaves"
        )
    rows = {
        (mixture.domains.get(row.leaf.source, mixture.default_domain), *row.leaf): row
        for row in totals.df.collect()
    }
    budgets = allocate_budgets(
        {path: row.n_tokens for path, row in rows.items()}, mixture
    )
    plans = [
        (row.leaf, path[0], row.n_docs, *divmod(budgets[path], row.n_tokens))
        for path, row in rows.items()
    ]
    schema = "leaf struct<lang: string, source: string>, domain string, n_docs long, full_epochs int, remainder long"
    return stage(doc_sizes.sparkSession.createDataFrame(plans, schema).coalesce(1))


def _add_sampling_cutoffs(doc_sizes: DataFrame, leaves: SizedFrame) -> SizedFrame:
    """Return ``(leaf, plan)``, where ``plan`` includes the shuffle key of the partial epoch's last document, if any.

    A leaf's n documents are split into sqrt(n) range buckets of about sqrt(n) each. Only the bucket totals and the
    bucket containing the cutoff are sorted.
    """
    bucketed = (
        lookup(doc_sizes, leaves.where("remainder > 0"), ["leaf"])
        .withColumn("draw", _shuffle_key(F.col("identity"), F.col("full_epochs")))
        .withColumn(
            "range", F.floor(F.col("draw") / 2.0**63 * F.ceil(F.sqrt("n_docs")))
        )
    )
    bucket_totals = bucketed.groupBy("leaf", "remainder", "range").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_buckets = stage(_find_budget_cutoff(bucket_totals, "range"))
    by_key = lookup(
        bucketed.drop("remainder"), cutoff_buckets, ["leaf", "range"]
    ).groupBy("leaf", "remainder", "draw")
    cutoff_keys = _find_budget_cutoff(
        by_key.agg(F.sum("n_tokens").alias("n_tokens")), "draw"
    ).drop("remainder")
    plan = F.struct("domain", "full_epochs", F.col("draw").alias("last_draw"))
    return stage(
        leaves.df.join(cutoff_keys, "leaf", "left").select("leaf", plan.alias("plan"))
    )


def _find_budget_cutoff(df: DataFrame, order: str) -> DataFrame:
    """Return the row where each leaf's running token total reaches ``remainder``, with the budget left before it."""
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order)
    ) - F.col("n_tokens")
    remaining_budgets = df.withColumn(
        "remainder", F.col("remainder") - preceding_tokens
    )
    return remaining_budgets.where("remainder BETWEEN 1 AND n_tokens").select(
        "leaf", order, "remainder"
    )


def _shuffle_key(doc_hash: Column, epoch: Column) -> Column:
    """Return a 63-bit pseudorandom sort key for a document in the given epoch."""
    return F.shiftrightunsigned(F.xxhash64(doc_hash, epoch), 1)
