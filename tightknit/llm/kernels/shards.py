"""Build an HNSW index for one shard of vectors, serialize it as blocks, and search it with streamed query blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tightknit.llm.kernels.arrays import (
    from_lists,
    merge_components,
    segment_offsets,
    run_starts,
    segment_sums,
)
from tightknit.llm.kernels.small_world import BUILD_BEAM_WIDTH, DEGREE, SmallWorldGraph
from tightknit.llm.kernels.words import to_bytes, from_bytes

INITIAL_BEAM_WIDTH = 16
BLOCK_VECTORS = 4096

# A contiguous slice of a shard's vectors at offset ``start``, as packed arrays. ``links`` holds each layer's edges.
BLOCK_SCHEMA = """n_dims int, shard long, start long, nodes binary, copies binary, vectors binary, centres binary,
    has_company binary, links array<binary>"""

# Each row holds one of: a node's connected component (``piece``) and link count; a pair of nodes too close to the
# threshold to classify (``n_links`` is null); or the ``recall`` measured during calibration.
RESULT_SCHEMA = "node long, piece long, n_links long, recall double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "piece": pa.int64(),
        "n_links": pa.int64(),
        "recall": pa.float64(),
    }
)

# Calibration uses up to this many real queries, and up to this many synthetic ones.
_CALIBRATION_QUERIES = 256

# Number of cosines computed, or links merged, per step.
_CELLS_PER_STEP = 1 << 20

# Upper bound on the cosine error from rounding two unit vectors to single precision.
_ROUNDING_TOLERANCE = 2e-7


def packed_vectors(embeddings: pa.Array) -> pa.Array:
    """Serialize each vector to bytes, or to null if it is all zeros or has a non-finite component."""
    components, sizes = from_lists(embeddings)
    # Null components become NaN. Adding 0 normalizes -0.0 to 0.0, so both serialize to the same bytes.
    components, offsets = components.to_numpy(
        zero_copy_only=False
    ) + 0, segment_offsets(sizes)
    n_finite, n_zeros = (
        segment_sums(mask, offsets)
        for mask in (np.isfinite(components), components == 0)
    )
    packed = from_bytes(
        components.view(np.uint8), components.itemsize * offsets, pa.binary()
    )
    return pc.if_else((n_finite == sizes) & (n_zeros < sizes), packed, None)


def exact_cosines(firsts: pa.Array, seconds: pa.Array, n_dims: pa.Array) -> pa.Array:
    """Compute the cosine similarity of each pair of packed vectors of equal dimension, in double precision."""
    (a, offsets), (b, _) = _unpack_unit_vectors(firsts, n_dims), _unpack_unit_vectors(
        seconds, n_dims
    )
    return pa.array(segment_sums(a * b, offsets))


def index_shard(shard: pa.Table, threshold: float) -> pa.Table:
    """Build the HNSW graph of a shard's vectors and return it as ``BLOCK_SCHEMA`` rows."""
    shard = shard.sort_by([("hash", "ascending"), ("node", "ascending")])
    shard_key = shard.select(["n_dims", "shard"])[:1].to_pylist()[0]
    normalized = (
        _unpack_unit_vectors(block["packed"], block["n_dims"])[0]
        for block in shard.to_batches(BLOCK_VECTORS)
    )
    vectors = np.concatenate(
        [chunk.astype(np.float32) for chunk in normalized]
    ).reshape(len(shard), -1)
    graph, has_neighbor = SmallWorldGraph.build(vectors, threshold)
    arrays = {"nodes": shard["node"].to_numpy(), "copies": shard["copies"].to_numpy()}
    arrays |= {
        "vectors": vectors,
        "centres": graph.centres,
        "has_company": has_neighbor,
    }
    blocks = []
    for start in range(0, len(shard), BLOCK_VECTORS):
        rows = slice(start, start + BLOCK_VECTORS)
        block = {column: values[rows].tobytes() for column, values in arrays.items()}
        block |= {
            "start": start,
            "links": [layer[rows].tobytes() for layer in graph.layers],
            "shard": shard_key["shard"],
        }
        blocks.append(
            pa.Table.from_pylist([block]).append_column(
                "n_dims", pa.array([shard_key["n_dims"]], pa.int32())
            )
        )
    return pa.concat_tables(blocks)


def search_shards(
    batches: Iterable[pa.RecordBatch], threshold: float, recall: float
) -> Iterator[pa.RecordBatch]:
    """Search each shard with its query blocks and yield ``RESULT_SCHEMA`` batches.

    For each ``search`` key, the input must hold one graph's blocks, in order, followed by its query blocks.
    """
    blocks = (
        block
        for batch in batches
        for row in range(len(batch))
        for block in batch[row : row + 1].to_pylist()
    )
    for (_, is_query), group in groupby(
        blocks, lambda block: (block["search"], block["links"] is None)
    ):
        if not is_query:
            shard = _Shard(list(group), threshold)
        else:
            yield from shard.answer(group, recall)


def calibrate_beam_width(
    graph: SmallWorldGraph, queries: np.ndarray, threshold: float, recall: float
) -> tuple[int, float]:
    """Widen the beam until overall and mean per-query recall meet the target; return the width and measured recall.

    Recall is measured against brute force. Few real queries have a match, and most of those are easy to find, so the
    target must also be met on synthetic queries, each just within the threshold of an indexed vector.
    """
    rng = np.random.default_rng(0)
    n_vectors = len(graph.vectors)
    targets = graph.vectors[
        rng.permutation(np.unique(graph.centres))[:_CALIBRATION_QUERIES]
    ]
    orthogonal = rng.normal(size=targets.shape)
    orthogonal -= targets * np.einsum("qd,qd->q", orthogonal, targets)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cosine = min(threshold + 1e-4, 1.0)
    synthetic_queries = (
        cosine * targets + np.sqrt(1 - cosine**2) * orthogonal
    ).astype(np.float32)

    beam_width, recalls = INITIAL_BEAM_WIDTH, [1.0]
    for sample in (
        synthetic_queries,
        queries[rng.permutation(len(queries))[:_CALIBRATION_QUERIES]],
    ):
        # Count the ground-truth matches per (query, cluster).
        pair_keys, n_matches = [], []
        for start in range(0, n_vectors, BLOCK_VECTORS):
            rows, matches = np.nonzero(
                sample @ graph.vectors[start : start + BLOCK_VECTORS].T >= threshold
            )
            block_keys, counts = np.unique(
                rows * n_vectors + graph.centres[start + matches], return_counts=True
            )
            pair_keys = [*pair_keys, block_keys]
            n_matches = [*n_matches, counts]
        pair_keys = np.concatenate(pair_keys)
        n_matches = np.concatenate(n_matches)
        query_ids, inverse = np.unique(pair_keys // n_vectors, return_inverse=True)
        while len(query_ids) and beam_width < n_vectors:
            rows, clusters = graph.balls_in_reach(
                sample[query_ids], threshold, beam_width
            )
            is_found = np.isin(pair_keys, query_ids[rows] * n_vectors + clusters)
            n_found = np.bincount(inverse, n_matches * is_found)
            n_true = np.bincount(inverse, n_matches)
            if (
                measured_recall := min(
                    n_found.sum() / n_true.sum(), (n_found / n_true).mean()
                )
            ) >= recall:
                recalls.append(measured_recall)
                break
            beam_width += max(INITIAL_BEAM_WIDTH, beam_width // 2)
    return beam_width, min(recalls)


class _Shard:
    """A shard's HNSW index, deserialized to serve the query blocks that follow it."""

    def __init__(self, blocks: list[dict], threshold: float):
        self._name = blocks[0]["shard"]
        self._threshold = threshold
        self._nodes, self._copies, vectors, centres = map(
            np.concatenate, zip(*map(_unpack_block, blocks))
        )
        layers = [
            np.frombuffer(b"".join(parts), np.int32)
            for parts in zip(*[block["links"] for block in blocks])
        ]
        self._graph = SmallWorldGraph(
            vectors, [links.reshape(-1, 2 * DEGREE) for links in layers], centres
        )
        self._members = np.argsort(centres, kind="stable")
        self._starts = segment_offsets(np.bincount(centres))

    def answer(self, blocks: Iterable[dict], recall: float) -> Iterator[pa.RecordBatch]:
        """Calibrate the beam width on the first block, then aggregate each block's links to this shard."""
        beam_width = None
        for block in blocks:
            nodes, copies, queries, _ = _unpack_block(block)
            if beam_width is None:
                beam_width, measured_recall = calibrate_beam_width(
                    self._graph, queries, self._threshold, recall
                )
                yield _build_result_batch(recall=[measured_recall])
            rows, clusters = self._balls_to_compare(block, beam_width)
            # Within a shard, match only against earlier vectors so that each pair is counted once.
            limits = np.arange(len(nodes)) + (
                block["start"] if block["shard"] == self._name else len(self._nodes)
            )

            nodes = np.append(self._nodes, nodes)
            copies = np.append(self._copies, copies)
            component_ids = np.arange(len(nodes))
            n_links = np.zeros(len(nodes), np.int64)
            for query_ids, matches, cosines in self._compare(queries, rows, clusters):
                is_eligible = matches < limits[query_ids]
                is_certain = cosines >= self._threshold + _ROUNDING_TOLERANCE
                query_ids = query_ids + len(self._nodes)
                if (is_borderline := is_eligible & ~is_certain).any():
                    yield _build_result_batch(
                        node=nodes[query_ids[is_borderline]],
                        piece=nodes[matches[is_borderline]],
                    )
                src = query_ids[is_eligible & is_certain]
                dst = matches[is_eligible & is_certain]
                np.add.at(n_links, src, copies[dst])
                np.add.at(n_links, dst, copies[src])
                component_ids = merge_components(component_ids, src, dst)
            linked = np.flatnonzero(n_links)
            yield _build_result_batch(
                node=nodes[linked],
                piece=nodes[component_ids[linked]],
                n_links=n_links[linked],
            )

    def _balls_to_compare(
        self, block: dict, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate ``(query, centre)`` pairs. Queries from this shard are also paired with their own cluster.

        Those queries already searched the earlier vectors on insertion, so they are skipped if that search found no
        near neighbor and its beam was wide enough.
        """
        _, _, queries, centres = _unpack_block(block)
        if block["shard"] != self._name:
            return self._graph.balls_in_reach(queries, self._threshold, beam_width)
        query_ids = np.flatnonzero(
            np.frombuffer(block["has_company"], bool) | (beam_width > BUILD_BEAM_WIDTH)
        )
        rows, clusters = self._graph.balls_in_reach(
            queries[query_ids], self._threshold, beam_width
        )
        is_other = clusters != centres[query_ids[rows]]
        return np.append(query_ids[rows[is_other]], query_ids), np.append(
            clusters[is_other], centres[query_ids]
        )

    def _compare(
        self, queries: np.ndarray, rows: np.ndarray, clusters: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of ``(query, member, cosine)`` for candidate cluster members that may meet the threshold."""
        order = np.argsort(clusters, kind="stable")
        buffer = []
        n_buffered = 0
        group_starts = np.flatnonzero(run_starts(clusters[order]))
        for cluster, query_ids in zip(
            clusters[order[group_starts]], np.split(rows[order], group_starts[1:])
        ):
            members = self._members[self._starts[cluster] : self._starts[cluster + 1]]
            vectors = self._graph.vectors[members].T.astype(np.float64)
            step = max(_CELLS_PER_STEP // len(members), 1)
            for start in range(0, len(query_ids), step):
                cosines = queries[query_ids[start : start + step]] @ vectors
                i, j = np.nonzero(cosines >= self._threshold - _ROUNDING_TOLERANCE)
                buffer.append((query_ids[start + i], members[j], cosines[i, j]))
                if (n_buffered := n_buffered + len(i)) >= _CELLS_PER_STEP:
                    yield list(map(np.concatenate, zip(*buffer)))
                    buffer, n_buffered = [], 0
        if buffer:
            yield list(map(np.concatenate, zip(*buffer)))


def _unpack_block(block: dict) -> tuple[np.ndarray, ...]:
    """Deserialize a block into ``(nodes, copies, vectors, centres)``."""
    nodes, copies, centres = (
        np.frombuffer(block[name], np.int64) for name in ("nodes", "copies", "centres")
    )
    return (
        nodes,
        copies,
        np.frombuffer(block["vectors"], np.float32).reshape(len(nodes), -1),
        centres,
    )


def _build_result_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _RESULT_ARROW_SCHEMA.names}
    ).cast(_RESULT_ARROW_SCHEMA)


def _unpack_unit_vectors(
    packed: pa.Array, n_dims: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and L2-normalize vectors in double precision; return the flattened components and per-vector offsets."""
    data = to_bytes(packed)[0]
    sizes = n_dims.to_numpy()
    components = data.view(f"f{len(data) // sizes.sum()}").astype(np.float64)
    offsets = segment_offsets(sizes)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme components.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(components), offsets[:-1]))
    components = np.ldexp(components, -np.repeat(exponents, sizes))
    return (
        components / np.repeat(np.sqrt(segment_sums(components**2, offsets)), sizes),
        offsets,
    )
