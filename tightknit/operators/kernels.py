"""Executor-side Python kernels that reduce the number of passes in iterative graph jobs.

Each processes a bounded number of rows. Spark partitions the work, merges the results and decides when to stop.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pandas import factorize
from pandas.util import hash_array
from pyspark import cloudpickle

# Pickle these functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Budget of cell visits for propagating level decreases within a tile. Remaining work is deferred to the next sweep.
_VISITS_PER_TILE = 100_000_000


def cascade_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Count each active (``open``) item's cells by level, as ``(id, level, n, at_most)``, in chunks of ``max_rows``.

    A cell row has the columns ``id``, ``was``, ``level``, ``slack`` and ``open`` for each member in turn. If an
    item loses more support than its slack within the chunk alone, its level must decrease, which may cascade to
    other items. ``at_most`` is its level after those decreases.
    """
    for chunk in _chunk_batches(batches, max_rows):
        yield from _cascade(chunk).to_batches(max_chunksize=100_000)


def contract_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges ``(scope, src, dst)`` into ``(scope, id, piece, rank)``, in chunks of at most ``max_rows``.

    ``piece`` is the lowest-hash node connected to ``id`` within the chunk, and ``rank`` is its hash.
    """
    for chunk in _chunk_batches(batches, max_rows):
        yield from _contract_edges(chunk)


def pack_arcs(arcs: pa.Table) -> dict[str, np.ndarray]:
    """Pack a tile's arcs ``(id, nbr, nbr_tile, weight)`` into arrays. Null weights become NaN, and null tiles -1."""
    arcs = arcs.sort_by(
        [("nbr_tile", "ascending"), ("nbr", "ascending"), ("id", "ascending")]
    )
    sources, source_idx = np.unique(arcs["id"].to_numpy(), return_inverse=True)
    nbrs = arcs["nbr"].to_numpy()
    offsets = np.flatnonzero(np.append(True, nbrs[1:] != nbrs[:-1])).astype(np.int32)
    targets = {
        "targets": nbrs[offsets].astype(np.int64),
        "homes": arcs["nbr_tile"].fill_null(-1).to_numpy()[offsets],
    }
    weights = arcs["weight"].to_numpy()
    return {
        "sources": sources,
        "starts": _downcast_counts(source_idx),
        "firsts": offsets,
        "weights": weights,
        **targets,
    }


def multiply_tile(
    tile: int,
    arcs: dict[str, np.ndarray],
    mail: pa.Table,
    read: Callable[[pa.Table], pa.Table] | None,
    diagonal: float,
) -> pa.Table:
    """Multiply a tile's sparse matrix of arc weights by the vectors ``(tile, id, ...)``.

    ``mail`` holds the vectors or, if ``read`` is given, messages that it decodes into vectors. Returns one message
    ``(tile, ids, sums)`` of partial sums per destination tile.
    """
    vectors = read(mail) if read else mail.sort_by("id")
    row_idx = np.searchsorted(vectors["id"].to_numpy(), arcs["sources"])[arcs["starts"]]
    weights = np.where(np.isnan(arcs["weights"]), diagonal, arcs["weights"])
    products = (weights * column.to_numpy()[row_idx] for column in vectors.columns[2:])
    sums = np.column_stack(
        [np.add.reduceat(values, arcs["firsts"]) for values in products]
    )
    split_points = np.flatnonzero(np.diff(arcs["homes"])) + 1
    dst_tiles = arcs["homes"][np.append(0, split_points)]
    messages = {
        "ids": np.split(arcs["targets"], split_points),
        "sums": np.split(sums, split_points),
    }
    serialized = {
        name: [part.tobytes() for part in parts] for name, parts in messages.items()
    }
    return pa.table({"tile": pa.array(dst_tiles, mask=dst_tiles < 0), **serialized})


def make_message_reader(
    columns: list[str], scale: float, offset: float
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that aggregates one tile's messages into ``(tile, id, columns)``, sorted by id.

    Each value is ``offset + scale * sum``.
    """

    def read_messages(messages: pa.Table) -> pa.Table:
        target_ids = np.frombuffer(b"".join(messages["ids"].to_pylist()), np.int64)
        sums = np.frombuffer(b"".join(messages["sums"].to_pylist())).reshape(
            len(target_ids), -1
        )
        ids, row_idx = np.unique(target_ids, return_inverse=True)
        totals = {
            column: offset + scale * np.bincount(row_idx, values)
            for column, values in zip(columns, sums.T)
        }
        return pa.table(
            {"tile": pa.repeat(messages["tile"][0], len(ids)), "id": ids, **totals}
        )

    return read_messages


def recolor_range(nodes: pa.Table) -> pa.Table:
    """Resolve colour conflicts in one range of the degree order, highest first, returning ``(id, choice)``.

    Each row lists its higher neighbours ``above`` with their ``colors``. Only nodes affected by a conflict are visited.
    """
    nodes = nodes.sort_by([("degree", "descending"), ("id", "descending")])
    ids = nodes["id"].to_numpy()
    colors = nodes["color"].to_numpy()
    nbrs = nodes["above"]
    nbr_colors = _flatten_lists(nodes["colors"])
    parent_idx = _parent_indices(nbrs)
    nbr_order = np.argsort(_flatten_lists(nbrs))
    nbr_colors = nbr_colors.copy()
    offsets = np.searchsorted(parent_idx, np.arange(len(ids) + 1))
    starts, ends = (
        np.searchsorted(_flatten_lists(nbrs), ids, side, nbr_order)
        for side in ("left", "right")
    )

    conflict_heap = np.unique(parent_idx[nbr_colors == colors[parent_idx]]).tolist()
    new_colors = {}
    while conflict_heap:
        row = heapq.heappop(conflict_heap)
        used_colors = nbr_colors[offsets[row] : offsets[row + 1]].tolist()
        if row not in new_colors and colors[row] in used_colors:
            occurrences = nbr_order[starts[row] : ends[row]]
            nbr_colors[occurrences] = new_colors[row] = max(
                set(range(len(used_colors) + 1)).difference(used_colors)
            )
            for lower_row in parent_idx[
                occurrences[colors[parent_idx[occurrences]] == new_colors[row]]
            ].tolist():
                heapq.heappush(conflict_heap, lower_row)
    return pa.table(
        {
            "id": ids[list(new_colors)],
            "choice": pa.array(list(new_colors.values()), pa.int32()),
        }
    )


def keep_in_order(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Greedily select disjoint cliques from ``(rank, members, firsts)`` sorted by rank, in chunks of ``max_rows``.

    ``firsts`` holds each member's lowest clique rank. A member of a clique ranked before the chunk may already be
    assigned, so its cliques stay undecided here, as do later cliques that overlap an undecided one.
    """
    for chunk in _chunk_batches(batches, max_rows):
        members, min_ranks = (
            _flatten_lists(chunk[name]).reshape(len(chunk), -1)
            for name in ("members", "firsts")
        )
        assigned = set()
        undecided = set(members[min_ranks < chunk["rank"][0].as_py()].tolist())
        is_selected = np.zeros(len(chunk), bool)
        for row, clique in enumerate(map(np.ndarray.tolist, members)):
            if assigned.isdisjoint(clique):
                is_selected[row] = undecided.isdisjoint(clique)
                (assigned if is_selected[row] else undecided).update(clique)
        yield from chunk.filter(is_selected).drop_columns("firsts").to_batches()


def make_seed_expander(max_size: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that greedily expands a seed, maximising the ratio of internal to total strength at each step.

    Its input has the candidate rows ``(seed, id, strength, nbrs, values)``, which list each weighted edge at one of
    its endpoints.
    """

    def expand_seed(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        strengths = candidates["strength"].to_numpy()
        nbrs = _flatten_lists(candidates["nbrs"])
        is_candidate = np.isin(nbrs, ids)
        endpoints = np.stack(
            [
                _parent_indices(candidates["nbrs"])[is_candidate],
                np.searchsorted(ids, nbrs[is_candidate]),
            ]
        )
        weights = _flatten_lists(candidates["values"])[is_candidate]

        members = [np.searchsorted(ids, candidates["seed"][0].as_py())]
        internal_strengths = [0]
        weight_to_set = np.zeros(len(ids), np.int64)
        while len(members) < max_size:
            side, edges = np.nonzero(endpoints == members[-1])
            weight_to_set[endpoints[1 - side, edges]] += weights[edges]
            weight_to_set[members] = 0
            if not weight_to_set.any():
                break
            internal_ratio = (internal_strengths[-1] + 2 * weight_to_set) / (
                strengths[members].sum() + strengths
            )
            members.append(np.where(weight_to_set > 0, internal_ratio, -1).argmax())
            internal_strengths.append(
                internal_strengths[-1] + 2 * weight_to_set[members[-1]]
            )
        columns = {
            "members": ids[members],
            "insides": np.array(internal_strengths),
            "volumes": np.cumsum(strengths[members]),
        }
        return pa.table(
            {
                "seed": candidates["seed"][:1],
                **{name: [values] for name, values in columns.items()},
            }
        )

    return expand_seed


def pack_cells(rows: pa.Table) -> dict[str, np.ndarray]:
    """Pack the rows ``(tile, id, mate, mate's tile, ..., bound)`` into arrays.

    There is one row for each cell of each item that the tile owns. The mate columns hold the cell's other members.
    """
    rows = rows.sort_by("id")
    items, *nbr_cols, bounds = (column.to_numpy() for column in rows.columns[1:])
    owned, sizes = np.unique(items, return_counts=True)
    ids, inverse = np.unique(
        np.concatenate([owned, *nbr_cols[::2]]).astype(np.int64), return_inverse=True
    )
    owned, nbrs = np.split(inverse.astype(np.int32), [len(owned)])
    owner_tiles = np.zeros(len(ids), np.int32)
    owner_tiles[nbrs] = np.concatenate(nbr_cols[1::2])
    per_item = {
        "own": owned,
        "sizes": _downcast_counts(sizes),
        "bounds": _downcast_counts(bounds[np.cumsum(sizes) - sizes]),
    }
    return {
        "ids": ids,
        "homes": _downcast_counts(owner_tiles),
        "mates": nbrs,
        **per_item,
    }


def lower_tile_levels(
    tile: int,
    arrays: dict[str, np.ndarray],
    mail: pa.Table,
    min_level: int,
    max_level: int,
) -> pa.Table:
    """Apply incoming messages, lower a tile's levels by h-index iteration, and emit updates to its neighbours' tiles.

    ``mail`` holds the messages ``(tile, ids, levels, kind, low)``, where ``low`` is a message's minimum level. A row
    with null ``ids`` stores the tile's own state: all levels known to it.
    """
    ids = arrays["ids"]
    owned = arrays["own"]
    sizes = arrays["sizes"].astype(np.int64)
    nbrs = arrays["mates"].astype(np.intp).reshape(-1, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    levels, changed = _apply_level_messages(ids, mail)
    should_send = np.full(len(owned), levels is None)
    if levels is None:
        levels = np.full(len(ids), min(max_level, np.iinfo(np.int32).max), np.int32)
        levels[owned], changed[owned] = (
            np.clip(np.minimum(sizes, arrays["bounds"]), min_level, max_level),
            True,
        )

    for _ in range(max(_VISITS_PER_TILE // nbrs.size, 1)):
        if not changed.any():
            break
        affected_cells = np.flatnonzero(changed.take(nbrs).any(axis=0))
        items = np.flatnonzero(
            np.bincount(np.searchsorted(starts, affected_cells, "right") - 1)
        )
        parent_idx, positions = _expand_list_indices(sizes[items])
        cell_levels = levels.take(nbrs[:, starts[items][parent_idx] + positions]).min(
            axis=0
        )
        levels_desc = (parent_idx << 32) - np.sort((parent_idx << 32) - cell_levels)
        h_index = np.maximum(
            np.bincount(parent_idx[levels_desc > positions], minlength=len(items)),
            min_level,
        )
        is_lower = h_index < levels[owned[items]]
        items = items[is_lower]
        changed = np.zeros(len(ids), bool)
        levels[owned[items]], changed[owned[items]], should_send[items] = (
            h_index[is_lower],
            True,
            True,
        )

    items = np.flatnonzero(should_send)
    parent_idx, positions = _expand_list_indices(sizes[items])
    senders = owned[items][parent_idx]
    receivers = nbrs[:, starts[items][parent_idx] + positions]
    dst_tiles = arrays["homes"][receivers].astype(np.int64)
    # Only neighbours at a higher level can be lowered, and those in this tile have seen all but the latest updates.
    needs_update = (levels[receivers] > levels[senders]) & (
        (dst_tiles != tile) | changed[senders]
    )
    keys = np.sort(((dst_tiles << 32) | senders)[needs_update])
    dst_tiles, senders = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 1 << 32)
    split_points = np.flatnonzero(np.diff(dst_tiles, prepend=-1))
    levels = _downcast_counts(
        np.minimum(levels, min(int(levels[owned].max()) + 1, int(levels.max())))
    )
    sender_groups = np.split(senders, split_points)[1:]
    return pa.table(
        {
            "tile": pa.array([tile, *dst_tiles[split_points].tolist()], pa.int32()),
            "ids": pa.array(
                [None, *[ids[group].tobytes() for group in sender_groups]], pa.binary()
            ),
            "levels": [
                levels.tobytes(),
                *[levels[group].astype(np.int32).tobytes() for group in sender_groups],
            ],
            "kind": [levels.dtype.str, *[None] * len(sender_groups)],
            "low": pa.array(
                [None, *[int(levels[group].min()) for group in sender_groups]],
                pa.int32(),
            ),
        }
    )


def tile_levels(tile: int, arrays: dict[str, np.ndarray], mail: pa.Table) -> pa.Table:
    """Return ``(id, n_cells, level, n_held)`` for a tile's items, from the output of ``lower_tile_levels``.

    ``n_held`` counts an item's cells whose other members are at or above its level, using the levels known to the tile.
    """
    levels = _apply_level_messages(arrays["ids"], mail)[0]
    owned = arrays["own"]
    sizes = arrays["sizes"].astype(np.int64)
    is_supporting = levels.take(arrays["mates"]).reshape(-1, sizes.sum()).min(
        axis=0
    ) >= np.repeat(levels[owned], sizes)
    support = np.add.reduceat(is_supporting.astype(np.int64), np.cumsum(sizes) - sizes)
    columns = {
        "id": arrays["ids"][owned],
        "n_cells": sizes,
        "level": levels[owned],
        "n_held": support,
    }
    return pa.table({name: values.astype(np.int64) for name, values in columns.items()})


def cells_above(
    tile: int, arrays: dict[str, np.ndarray], mail: pa.Table, threshold: int
) -> pa.Table:
    """Return ``(id, mate1, ..., bound)`` for a tile's cells whose members all have a level above ``threshold``.

    ``bound`` is the current level of ``id``.
    """
    levels = _apply_level_messages(arrays["ids"], mail)[0]
    owners = np.repeat(arrays["own"], arrays["sizes"].astype(np.int64))
    members = np.vstack([owners, arrays["mates"].reshape(-1, len(owners))])
    items, *nbrs = members[:, levels.take(members).min(axis=0) > threshold]
    nbr_cols = {f"mate{i}": arrays["ids"][nbr] for i, nbr in enumerate(nbrs, 1)}
    return pa.table(
        {
            "id": arrays["ids"][items],
            **nbr_cols,
            "bound": levels[items].astype(np.int64),
        }
    )


def count_cells_above(
    tile: int, arrays: dict[str, np.ndarray], mail: pa.Table, threshold: int
) -> pa.Table:
    """Return the row count of ``cells_above`` as ``(n)``."""
    return pa.table({"n": [cells_above(tile, arrays, mail, threshold).num_rows]})


def _apply_level_messages(
    ids: np.ndarray, mail: pa.Table
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return a tile's saved levels with updates applied (None if it has no state yet), and a mask of updated ids."""
    changed = np.zeros(len(ids), bool)
    is_update = mail["ids"].is_valid().to_numpy()
    if is_update.all():
        return None, changed
    [state], updates = mail.filter(~is_update).to_pylist(), mail.filter(is_update)
    levels = np.frombuffer(state["levels"], state["kind"]).copy()
    indices = np.searchsorted(
        ids, np.frombuffer(b"".join(updates["ids"].to_pylist()), np.int64)
    )
    levels[indices] = np.minimum(
        levels[indices],
        np.frombuffer(b"".join(updates["levels"].to_pylist()), np.int32),
    )
    changed[indices] = True
    return levels, changed


def _expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, for flattened lists of the given sizes."""
    parent_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(sizes) - sizes)[parent_idx],
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().value_parent_indices().to_numpy()


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            part = batch.slice(start, max_rows)
            if n_buffered + part.num_rows > max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
            buffer.append(part)
            n_buffered += part.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def _cascade(cells: pa.Table) -> pa.Table:
    columns = [column.to_numpy() for column in cells.columns]
    member_ids, prev_levels, levels, slacks, is_active = (
        np.column_stack(columns[field::5]) for field in range(5)
    )
    members, ids = factorize(member_ids.ravel())
    members = members.reshape(member_ids.shape)
    upper_bounds = np.empty(len(ids), np.int64)
    slack = np.empty(len(ids), np.int64)
    upper_bounds[members], slack[members] = levels, slacks

    level = levels.min(axis=1, keepdims=True)
    slack -= np.bincount(
        members[(prev_levels.min(axis=1, keepdims=True) >= levels) & (level < levels)],
        minlength=len(ids),
    )
    supports_member = is_active & (levels == level)
    sizes = np.bincount(members[supports_member], minlength=len(ids))
    ends = np.cumsum(sizes)
    cells_by_item = np.nonzero(supports_member)[0][np.argsort(members[supports_member])]

    is_live_cell = np.ones(len(members), dtype=bool)
    is_live_item = sizes > 0
    frontier = np.flatnonzero(is_live_item & (slack < 0))
    while frontier.size:
        is_live_item[frontier] = False
        upper_bounds[frontier] -= 1
        counts = sizes[frontier]
        removed_cells = np.unique(
            cells_by_item[
                np.repeat(ends[frontier] - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ]
        )
        removed_cells = removed_cells[is_live_cell[removed_cells]]
        is_live_cell[removed_cells] = False
        affected, lost_support = np.unique(
            members[removed_cells][supports_member[removed_cells]], return_counts=True
        )
        slack[affected] -= lost_support
        frontier = affected[is_live_item[affected] & (slack[affected] < 0)]

    keys, n = np.unique((level * len(ids) + members)[is_active], return_counts=True)
    level, items = np.divmod(keys, len(ids))
    return pa.table(
        {
            "id": ids[items].astype(np.int64),
            "level": level,
            "n": n,
            "at_most": upper_bounds[items],
        }
    )


def _contract_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    scope = edges.drop_columns(["src", "dst"])
    nodes, ids, hashes = _number_by_hash(edges)
    id_codes, n_nodes = nodes, len(ids)
    for column in scope.columns:
        scope_codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        nodes, n_nodes = _number_keys(
            (scope_codes.astype(np.int64) * n_nodes + nodes.reshape(2, -1)).ravel()
        )

    parent = np.arange(n_nodes, dtype=np.int32)
    src, dst = nodes.reshape(2, -1)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]

    endpoint_idx = np.empty_like(parent)
    endpoint_idx[nodes] = np.arange(len(nodes), dtype=np.int32)
    id_idx = id_codes[endpoint_idx]
    columns = {
        name: scope[name].take(endpoint_idx % edges.num_rows)
        for name in scope.column_names
    }
    columns |= {
        "id": ids[id_idx],
        "piece": ids[id_idx[parent]],
        "rank": hashes[id_idx[parent]],
    }
    return pa.table(columns).to_batches(max_chunksize=100_000)


def _number_by_hash(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dense, hash-ordered codes for all ``src`` followed by all ``dst``, and the id and hash of each code."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    # The hash is a bijection on 64-bit integers, so ids cannot collide.
    codes, n_ids = _number_keys(
        hash_array(endpoints.astype(np.int64, copy=False)).view(np.int64)
    )
    ids = np.empty(n_ids, endpoints.dtype)
    ids[codes] = endpoints
    return codes, ids, hash_array(ids.astype(np.int64, copy=False)).view(np.int64)


def _number_keys(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each key's zero-based dense rank and the distinct key count. Sorts ``keys`` in place to save memory."""
    order = np.argsort(keys).astype(np.int32)
    keys.sort()
    sorted_ranks = np.zeros(len(keys), np.int32)
    ranks = np.empty(len(keys), np.int32)
    np.not_equal(keys[1:], keys[:-1], out=sorted_ranks[1:])
    ranks[order] = np.cumsum(sorted_ranks, dtype=np.int32, out=sorted_ranks)
    return ranks, int(sorted_ranks[-1]) + 1
