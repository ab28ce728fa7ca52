"""Exact Jaccard self-join on word shingles, using R-trees over count vectors.

Spark partitions the sets for comparison without missing any matching pair:

1. Deduplicate identical sets into a single node.
2. Prune sets whose lowest-hash shingles include too many unique ones for any match to be possible.
3. Apply a prefix filter. With shingles ordered from rare to common, similar sets share one of the first few and are
   assigned to the same cell, keyed by the minimum node hash among the sets containing that shingle. Common passages
   sort last, so they do not inflate cells. This is done within size bands, so a compilation is not assigned to the
   cell of every short text that it quotes.
4. Split cells into blocks of bounded size. Each pair of blocks in a cell forms a tile.

Within a tile, the R-trees in ``kernels.count_tree`` generate candidate pairs, which are verified on the full sets.
Counting links in a large near-duplicate cluster requires all of its tiles. Finding its connected component does not:
once tiles of neighbouring blocks have connected most of a cell, only the remaining sets are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tightknit.llm.frames import (
    DOC_KEY,
    join_by_document,
    select_keyed_texts,
    make_text_udf,
    unused_column_name,
    with_struct_fields,
    workspace,
)
from tightknit.llm.groups import TALLY_SCHEMA, label_groups
from tightknit.llm.kernels.count_tree import join_tile
from tightknit.llm.kernels.shingles import profile_sets, shingle_lists
from tightknit.operators.components import label_components
from tightknit.plans.joins import (
    NO_SKEW,
    find_hot_keys,
    lookup,
    shuffled_lookup,
    repartition_for_compute,
    stage_counts,
)
from tightknit.plans.staging import SizedFrame, stage

# Fixed per-set overhead added to the shingle count when sizing blocks. Bounds the pairs in a tile of very short texts.
_SET_WEIGHT = 256

# Number of blocks on each side of a block that count as its neighbours.
_NEIGHBOR_BLOCK_DISTANCE = 3

# Ratio of set sizes between consecutive size bands.
_BAND_RATIO = 4


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    n_groups: int = 128,
    block_weight: int = 250_000,
) -> DataFrame:
    """Group near-duplicate documents by exact Jaccard similarity.

    Returns ``(doc_id, n_shingles, component_id, n_links, kept, id, tag)`` for each ``(doc_id, text)`` row.

    Each text becomes a set of ``width``-word shingles, with A-Z lower-cased; a shorter text is a single shingle.
    Rows are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the minimum ``doc_id``
    in the connected component (null if all are null), ``n_links`` counts directly linked rows, and ``kept`` marks
    the first document of each component. Null or wordless texts have no links and are kept. Duplicate rows link to
    each other, other columns are ignored, and empty input yields no rows.

    Disabling ``count_links`` omits ``n_links`` and skips most of the work in large groups. ``n_groups`` and
    ``block_weight`` affect performance only. Texts are never truncated; a task needs memory of about twenty times
    the size of a single text.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as keep:
        profiles = _compute_set_profiles(texts, width, ratio)
        nodes = _deduplicate_sets(profiles)
        sets = _build_shingle_sets(
            texts, _filter_candidate_sets(profiles, nodes), width
        )
        members = _members(sets.df, ratio).withColumn("is_joined", F.lit(False))
        join_fn = partial(_join_tiles, sets, threshold=ratio, n_groups=n_groups)
        if count_links:
            tallies = join_fn(_with_candidate_blocks(_blocks(members, block_weight)))
        else:
            tallies = _compute_link_tallies(members, join_fn, block_weight)
        groups = label_groups(
            nodes.select("node", "first", "copies", "fingerprint"), tallies
        )
        hot_keys = find_hot_keys(groups.select("fingerprint", "copies"), "copies")
        result = lookup(
            profiles.drop("node", "probes"), groups, ["fingerprint"], "left", hot_keys
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, group.doc_id) AS component_id",
            "if(n_shingles = 0, 0, n_links) AS n_links",
            "n_shingles = 0 OR (id = group.id AND tag = group.tag) AS kept",
            *DOC_KEY,
        )
        return keep(stage(result if count_links else result.drop("n_links")).df)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each ``jaccard_groups`` group with all its columns, dropping duplicate rows too."""
    count_col = unused_column_name(docs, "n_rows")
    row_num_col = unused_column_name(docs, "place")
    with workspace(docs.sparkSession) as keep:
        groups = jaccard_groups(docs, width, threshold, count_links=False)
        kept_counts = groups.groupBy(*DOC_KEY).agg(F.count_if("kept").alias(count_col))
        duplicate_keys = stage_counts(
            kept_counts.where(F.col(count_col) != 1), count_col
        )
        keep(duplicate_keys.df)
    flagged = join_by_document(docs, duplicate_keys)
    result = flagged.where(F.isnull(count_col))
    if duplicate_keys.metrics["largest"]:
        window = Window.partitionBy("doc_id", "text").orderBy(
            F.to_json(F.struct(docs["*"]).dropFields("text"))
        )
        duplicate_rows = flagged.where(F.col(count_col) > 1).withColumn(
            row_num_col, F.row_number().over(window)
        )
        result = result.union(
            duplicate_rows.where(F.col(row_num_col) == 1).drop(row_num_col)
        )
    return result.drop(count_col)


def _compute_set_profiles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Apply ``profile_sets`` to each row and assign it a unique ``node`` id."""
    schema = "fingerprint binary, n_shingles long, probes array<long>, max_unique long"
    profile_udf = make_text_udf(
        partial(profile_sets, width=width, threshold=threshold), schema
    )
    profiles = with_struct_fields(texts, profile_udf("text")).drop("text")
    return stage(profiles.withColumn("node", F.monotonically_increasing_id())).df


def _deduplicate_sets(profiles: DataFrame) -> SizedFrame:
    """Return one node per distinct set, with its ``first`` document and number of ``copies``."""
    sets = profiles.groupBy("fingerprint", "n_shingles", "max_unique")
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id"))
    return stage(
        sets.agg(
            F.min("node").alias("node"),
            first_doc.alias("first"),
            F.count("*").alias("copies"),
        )
    )


def _filter_candidate_sets(profiles: DataFrame, nodes: SizedFrame) -> SizedFrame:
    """Return ``(id, tag, node, copies)`` for sets with at most ``max_unique`` unshared probe shingles."""
    probes = lookup(profiles, nodes.select("node"), ["node"], "left_semi", NO_SKEW)
    by_shingle = probes.select("node", F.explode("probes").alias("shingle")).groupBy(
        "shingle"
    )
    unique_counts = (
        by_shingle.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .count()
    )
    candidates = nodes.df.join(unique_counts, "node", "left").where(
        "coalesce(count, 0) <= max_unique"
    )
    return stage(candidates.select("first.id", "first.tag", "node", "copies"))


def _build_shingle_sets(texts: DataFrame, nodes: SizedFrame, width: int) -> SizedFrame:
    """Compute the shingle set of each node and return ``(node, copies, shingles)``."""
    shingle_udf = make_text_udf(partial(shingle_lists, width=width), "array<long>")
    node_texts = (
        lookup(texts, nodes, DOC_KEY, hot=NO_SKEW)
        .select("node", "copies", "text")
        .distinct()
    )
    return stage(
        node_texts.select("node", "copies", shingle_udf("text").alias("shingles"))
    )


def _members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to cells by prefix filtering and return ``(node, size, cell, earlier)``.

    A set's prefix is its rarest shingles, at least one of which any match must contain. Each set is assigned to every
    size band from that of its smallest possible match up to its own, so two similar sets share the smaller one's band.
    """
    size = F.size("shingles").cast("long")
    min_match_size = F.greatest(
        F.floor(size * threshold.numerator / threshold.denominator), F.lit(1)
    )
    bands = F.sequence(
        *[F.floor(F.log(float(_BAND_RATIO), bound)) for bound in (min_match_size, size)]
    )
    postings = sets.select(
        "node", size.alias("size"), "shingles", F.explode(bands).alias("band")
    )
    # Hash the band into each shingle so that frequencies are counted per band.
    postings = postings.withColumn("shingle", F.explode("shingles")).withColumn(
        "shingle", F.xxhash64("band", "shingle")
    )
    shared = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min(F.xxhash64("node")).alias("cell")
    )
    shared = stage_counts(shared.where("n_holders > 1"), "n_holders")
    hot_shingles = find_hot_keys(shared.select("shingle", "n_holders"), "n_holders")
    runs = shuffled_lookup(postings.drop("shingles"), shared, ["shingle"], hot_shingles)
    runs = runs.groupBy("node", "size", "band", "n_holders", "cell").count()
    suffix_size = F.sum("count").over(
        Window.partitionBy("node", "band").orderBy(F.desc("n_holders"), F.desc("cell"))
    )
    in_prefix = (
        F.col("n_left") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes = runs.withColumn("n_left", suffix_size).where(in_prefix)
    cells = stage(
        prefixes.groupBy("node", "size").agg(
            F.sort_array(F.collect_set("cell")).alias("cells")
        )
    ).df
    members = cells.selectExpr("*", "posexplode(cells) AS (place, cell)")
    return members.selectExpr(
        "node", "size", "cell", "slice(cells, 1, place) AS earlier"
    )


def _blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member a ``block`` out of its cell's ``n_blocks``. The first ``n_open`` hold unjoined members."""

    def count_blocks(predicate: str) -> Column:
        return F.expr(
            f"least(ceil(sum(if({predicate}, size + {_SET_WEIGHT}, 0)) / {block_weight}), count_if({predicate}))"
        )

    block_counts = count_blocks("NOT is_joined").alias("n_open"), count_blocks(
        "is_joined"
    ).alias("n_joined")
    sizes = members.groupBy("cell").agg(F.count("*").alias("n_sets"), *block_counts)
    sizes = stage_counts(sizes.where("n_sets > 1 AND n_open > 0"), "n_sets")
    return lookup(
        members,
        sizes,
        ["cell"],
        hot=find_hot_keys(sizes.select("cell", "n_sets"), "n_sets"),
    ).selectExpr(
        "*",
        "n_open + n_joined AS n_blocks",
        "if(is_joined, n_open, 0) + pmod(xxhash64(node), if(is_joined, n_joined, n_open)) AS block",
    )


def _with_candidate_blocks(blocks: DataFrame, reach: int | None = None) -> DataFrame:
    """Add ``partners``, the blocks within ``reach`` to compare against, skipping pairs where both are joined."""
    first = "0"
    last = "if(is_joined, n_open, n_blocks) - 1"
    if reach is not None:
        first = f"greatest({first}, block - {reach})"
        last = f"least({last}, block + {reach})"
    return blocks.selectExpr(
        "cell", "block", "node", "earlier", f"sequence({first}, {last}) AS partners"
    )


def _join_tiles(
    sets: SizedFrame, partnered: DataFrame, threshold: Fraction, n_groups: int
) -> DataFrame:
    """Replicate each set to one tile per block in its ``partners``, then count the links within each tile."""
    tile_keys = ["cell", "row", "column"]
    replicated = (
        shuffled_lookup(partnered, sets, ["node"], NO_SKEW)
        .withColumn("partner", F.explode("partners"))
        .selectExpr(
            "*", "least(block, partner) AS row", "greatest(block, partner) AS column"
        )
        .select(*tile_keys, "block", "node", "copies", "earlier", "shingles")
    )
    tiles = repartition_for_compute(replicated, *tile_keys).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda tile: join_tile(tile, threshold, n_groups), TALLY_SCHEMA
    )


def _compute_link_tallies(
    members: DataFrame, join_fn: Callable[[DataFrame], DataFrame], block_weight: int
) -> DataFrame:
    """Compute enough link tallies to determine the connected components, in up to two passes.

    The first pass joins neighbouring blocks. The second skips only pairs within each cell's largest component.
    """
    blocks = _blocks(members, block_weight)
    first_pass = stage(
        join_fn(_with_candidate_blocks(blocks, _NEIGHBOR_BLOCK_DISTANCE))
    ).df
    pending = stage(
        blocks.where(F.col("n_blocks") > _NEIGHBOR_BLOCK_DISTANCE + 1).select(
            *members.columns
        )
    )
    if not pending.n_rows:
        return first_pass
    roots = stage(
        label_components(
            first_pass.selectExpr("node AS src", "piece AS dst")
        ).withColumnRenamed("id", "node")
    )
    labelled = lookup(pending.df, roots, ["node"], "left", NO_SKEW)
    labelled = stage(labelled.withColumn("root", F.coalesce("root", "node"))).df
    components_by_cell = labelled.groupBy("cell", "root").count().groupBy("cell")
    largest_components = stage(
        components_by_cell.agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
    )
    flagged = lookup(labelled, largest_components, ["cell"]).withColumn(
        "is_joined", F.expr("root = largest")
    )
    return first_pass.union(
        join_fn(_with_candidate_blocks(_blocks(flagged, block_weight)))
    )
