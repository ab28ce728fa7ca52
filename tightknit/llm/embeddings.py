"""Near-duplicate vector detection using a navigable small-world (NSW) graph index per shard.

The input is read once and staged with each vector packed into bytes at its original precision. Identical vectors are
deduplicated into one node by fingerprint alone, and nodes are hash-partitioned into shards of bounded size, regardless
of how they cluster. Each shard's index is built once and stored in single precision. Blocks of query vectors are then
streamed through each index, with the beam width increased until it passes a recall audit on that index. Each pair of
shards only needs to be searched in one direction. Every candidate's cosine similarity is verified, using the original
vectors when it is within rounding error of the threshold, and matches are merged into connected components in Spark.
Search cost scales with rows times shards, so shards should be as large as task memory allows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import workspace
from tightknit.llm.groups import label_groups
from tightknit.llm.kernels.shards import (
    BLOCK_SCHEMA,
    BLOCK_VECTORS,
    RESULT_SCHEMA,
    exact_cosines,
    index_shard,
    packed_vectors,
    search_shards,
)
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    find_hot_keys,
    lookup,
    repartition_for_compute,
    stage_counts,
    union,
)
from tightknit.plans.staging import SizedFrame, stage

# Per-vector overhead in a shard, excluding the components: graph links, node id and ball (local cluster) data.
_NODE_BYTES = 200

# Minimum query blocks that justify replicating an index to another task, and maximum query blocks per task.
_BLOCKS_PER_SEARCH = 4, 256

_BATCH_BYTES = 16 << 20

# Two independent hashes of a vector's bytes.
_FINGERPRINT_COLUMNS = ["hash", "check"]


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity.

    Returns ``(vec_id, n_links, component_id, kept, audited_recall)`` for each input row ``(vec_id, embedding)``.

    Every linked pair has a cosine similarity of at least ``threshold`` in double precision. Each search reaches the
    target ``recall`` in its audit, and ``audited_recall`` is the minimum across searches. ``component_id`` is the
    minimum ``vec_id`` in the connected component (null if all are null), and ``kept`` marks the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither are
    vectors of different dimensions. Duplicate rows link to each other, empty input returns no rows, and other columns
    are ignored. Each task needs about four times ``shard_bytes`` of memory.
    """
    if not (0 < threshold <= 1 and 0 <= recall <= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    with workspace(vectors.sparkSession, _BATCH_BYTES) as persist_result:
        packed_rows = stage(_pack_vectors(vectors)).df
        valid_rows = packed_rows.where("n_dims IS NOT NULL")
        invalid_rows = packed_rows.where("n_dims IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        nodes = valid_rows.groupBy(*_FINGERPRINT_COLUMNS, "n_dims").agg(
            F.min("node").alias("node"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        nodes = stage(nodes)
        distinct_vectors = lookup(
            valid_rows, nodes.select("node", "copies"), ["node"], hot=NO_SKEW
        )
        shard_counts = _compute_shard_counts(nodes.df, shard_bytes)
        searches = _plan_shard_searches(
            _build_index(distinct_vectors, shard_counts, threshold), shard_counts
        )
        search_results = stage(
            searches.mapInArrow(
                partial(search_shards, threshold=threshold, recall=recall),
                RESULT_SCHEMA,
            ),
            recall=F.coalesce(F.min("recall"), F.lit(1.0)),
            n_unsure=F.count("node") - F.count("n_links"),
        )
        link_counts = search_results.df.where("n_links IS NOT NULL").drop("recall")
        if search_results.metrics["n_unsure"]:
            link_counts = link_counts.union(
                _verify_candidate_pairs(
                    search_results.df.where("n_links IS NULL"),
                    distinct_vectors,
                    threshold,
                )
            )
        groups = label_groups(
            nodes.select("node", "first", "copies", *_FINGERPRINT_COLUMNS), link_counts
        )
        hot_keys = find_hot_keys(
            groups.select(*_FINGERPRINT_COLUMNS, "copies"), "copies"
        )
        labeled_rows = lookup(
            valid_rows.select("vec_id", *_FINGERPRINT_COLUMNS),
            groups,
            _FINGERPRINT_COLUMNS,
            hot=hot_keys,
        )
        result = labeled_rows.selectExpr(
            "vec_id", "n_links", "group AS component_id"
        ).union(invalid_rows)
        extra_columns = {
            "kept": F.expr("vec_id <=> component_id"),
            "audited_recall": F.lit(search_results.metrics["recall"]),
        }
        return persist_result(result.withColumns(extra_columns))


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack and fingerprint each vector, returning ``(vec_id, packed, n_dims, node, hash, check)``.

    ``node`` is a unique row id, and ``n_dims`` is null for invalid vectors.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    packed = F.arrow_udf(packed_vectors, "binary")(embedding).alias("packed")
    n_dims = (F.octet_length("packed") / (4 if is_float32 else 8)).cast("int")
    hashes = {
        name: F.xxhash64(F.lit(seed), "packed")
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    }
    packed_rows = vectors.select(F.col("vec_id").cast("long"), packed)
    return packed_rows.withColumns(
        {"n_dims": n_dims, "node": F.monotonically_increasing_id(), **hashes}
    )


def _compute_shard_counts(nodes: DataFrame, shard_bytes: int) -> SizedFrame:
    """Return ``(n_dims, n, n_shards)``: the vector count and shard count for each dimensionality."""
    n_shards = F.ceil(
        F.count("*") * (4 * F.col("n_dims") + _NODE_BYTES) / shard_bytes
    ).alias("n_shards")
    return stage_counts(
        nodes.groupBy("n_dims").agg(F.count("*").alias("n"), n_shards), "n"
    )


def _with_shard_counts(df: DataFrame, shard_counts: SizedFrame) -> DataFrame:
    return lookup(
        df,
        shard_counts,
        ["n_dims"],
        hot=find_hot_keys(shard_counts.select("n_dims", "n"), "n"),
    )


def _build_index(
    nodes: DataFrame, shard_counts: SizedFrame, threshold: float
) -> DataFrame:
    """Build each shard's graph index and return the staged blocks."""
    packed_rows = nodes.select("hash", "node", "copies", "n_dims", "packed")
    sharded_rows = _with_shard_counts(packed_rows, shard_counts).withColumn(
        "shard", F.expr("pmod(hash, n_shards)")
    )
    shards = repartition_for_compute(
        sharded_rows.drop("n", "n_shards"), "n_dims", "shard"
    ).groupBy("n_dims", "shard")
    return stage(
        shards.applyInArrow(lambda shard: index_shard(shard, threshold), BLOCK_SCHEMA)
    ).df


def _plan_shard_searches(blocks: DataFrame, shard_counts: SizedFrame) -> DataFrame:
    """Partition the blocks so that each ``search`` gets a copy of one index followed by a stripe of its query blocks.

    To balance the load, shards form a ring in which each queries itself and the next half of the ring.
    """
    min_blocks, max_blocks = _BLOCKS_PER_SEARCH
    n_query_blocks = F.expr(f"n / n_shards * (n_shards DIV 2 + 1) / {BLOCK_VECTORS}")
    stripes_for_parallelism = F.least(
        blocks.sparkSession.sparkContext.defaultParallelism / F.col("n_shards"),
        n_query_blocks / min_blocks,
    )
    blocks = _with_shard_counts(blocks, shard_counts).withColumn(
        "n_stripes",
        F.ceil(F.greatest(stripes_for_parallelism, n_query_blocks / max_blocks)),
    )
    index_replicas = blocks.selectExpr(
        "*", "shard AS target", "explode(sequence(0, n_stripes - 1)) AS stripe"
    )
    max_offset = "(n_shards - int(2 * shard >= n_shards)) DIV 2"
    queries = blocks.drop("links").selectExpr(
        "*", f"explode(sequence(shard, shard + {max_offset})) AS target"
    )
    stripe = F.expr(f"(shard + start DIV {BLOCK_VECTORS}) % n_stripes")
    search_key = F.expr("struct(n_dims, target % n_shards AS target, stripe)").alias(
        "search"
    )
    search_blocks = union(
        [index_replicas, queries.withColumn("stripe", stripe)]
    ).select(search_key, *blocks.columns)
    return repartition_for_compute(search_blocks, "search").sortWithinPartitions(
        "search", F.isnull("links"), "shard", "start"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return link counts for the ``(node, piece)`` pairs whose original vectors meet the similarity threshold."""
    candidate_nodes = stage(
        candidates.selectExpr("explode(array(node, piece)) AS node").distinct()
    )
    original_vectors = lookup(nodes, candidate_nodes, ["node"], "left_semi", NO_SKEW)
    pairs = attach(
        candidates,
        stage(original_vectors.selectExpr("node AS id", "packed", "n_dims", "copies")),
        ["node", "piece"],
    )
    cosine = F.arrow_udf(exact_cosines, "double").asNondeterministic()(
        "node_packed", "piece_packed", "node_n_dims"
    )
    verified_pairs = pairs.withColumn("cosine", cosine).where(
        F.col("cosine") >= threshold
    )
    return verified_pairs.selectExpr(
        "stack(2, node, piece, piece_copies, piece, piece, node_copies) AS (node, piece, n_links)"
    )
