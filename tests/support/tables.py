"""Builders for test data directories. All rows, including the malformed text lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import brute_force, graphs

_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_FLAG = pa.bool_()
_NODE = pa.struct({"id": _ID, "degree": _ID})
COLUMNS = {
    "edge_log": {"src": _ID, "dst": _ID, "seen_at": _TIME, "loaded_at": _TIME},
    "edge_changes": {
        "change_id": _ID,
        "op": _TEXT,
        "src": _ID,
        "dst": _ID,
        "changed_at": _TIME,
    },
    "edge_lines": {
        "graph_name": _TEXT,
        "file_name": _TEXT,
        "line_no": _ID,
        "line": _TEXT,
    },
    "neighbor_lists": {"list_id": _ID, "anchor": _NODE, "nbrs": pa.list_(_NODE)},
    "pair_anchors": {
        "record_id": _ID,
        "lo": _NODE,
        "hi": _NODE,
        "anchors": pa.list_(_NODE),
    },
    "graph_nodes": {
        "node_id": _ID,
        "district": _TEXT,
        "is_spam": _FLAG,
        "holdout": _FLAG,
    },
    "memberships": {"group_id": _ID, "node_id": _ID, "joined_at": _TIME},
    "candidate_pairs": {
        "pair_id": _ID,
        "node_a": _ID,
        "node_b": _ID,
        "accepted": _FLAG,
        "holdout": _FLAG,
    },
    "watch_nodes": {"node_id": _ID, "added_at": _TIME},
    "lineitem": {"l_orderkey": _ID, "l_partkey": _ID},
}

# Each case is an input line followed by its expected parse status and node IDs.
EDGE_LINE_CASES = [
    ("1 2", "edge", 1, 2),
    ("\t 2\t\t3  \r", "edge", 2, 3),
    ("001 0000000000000000000000003 0.5 more", "edge", 1, 3),
    ("-0 -4\r", "edge", 0, -4),
    ("5 5", "edge", 5, 5),
    ("-9223372036854775808 9223372036854775807", "edge", graphs.LOWEST, graphs.HIGHEST),
    ("6 7 " + "x" * 50_000, "edge", 6, 7),
    ("", "blank", None, None),
    (" \t\r", "blank", None, None),
    ("  #1 2", "comment", None, None),
    *[
        (line, "malformed", None, None)
        for line in (
            "8",
            "8,9",
            "+8 9",
            "8 9.0",
            "8 9#",
            "- 9",
            "src dst",
            "9223372036854775808 1",
            "1 -9223372036854775809",
            "8 \N{FULLWIDTH DIGIT NINE}",
            "8\N{NO-BREAK SPACE}9",
            "8 9\N{LINE SEPARATOR}",
            "\N{BYTE ORDER MARK}8 9",
            "\f",
            "9" * 50_000,
        )
    ],
]


def hour(number):
    """Return the timestamp ``number`` hours after Monday, 1 January 2024, 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=number)


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(folder, **rows):
    """Write every table to ``folder`` as Parquet. Tables that are not specified are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def logged(rows):
    """Convert edge rows to ``edge_log`` records with timestamps one hour apart."""
    return [(*row, hour(i), hour(i)) for i, row in enumerate(rows)]


def make_edge_case_tables(seed=1):
    """Generate all tables for one small graph, with nulls, duplicates, ties and boundary values wherever possible."""
    rng = random.Random(seed)
    edges = graphs.mixed_graph(seed)
    nbrs = brute_force.neighbors(edges)
    ids = [*sorted(nbrs), 31337]

    def maybe_null(value, null_probability=0.05):
        return None if rng.random() < null_probability else value

    def make_node(node_id):
        return maybe_null(
            (
                maybe_null(node_id, 0.01),
                maybe_null(len(nbrs[node_id]) - rng.choice([0] * 20 + [1, 50]), 0.01),
            ),
            0.01,
        )

    def make_nodes(members):
        return maybe_null(
            [
                make_node(member)
                for member in sorted(members)
                for _ in range(rng.choice([1] * 9 + [2]))
            ]
        )

    edge_log = []
    for src, dst in graphs.make_dirty_rows(edges, seed):
        seen_hour = rng.choice((0, 720, 2160)) + 12 * rng.randrange(-2, 16)
        edge_log.append(
            (
                src,
                dst,
                maybe_null(hour(seen_hour)),
                hour(seen_hour + rng.choice((-1, 0, 1, 1, 1, 48, 49, 400))),
            )
        )
    edge_log += [(7, 8, hour(5), hour(6))] * (len(edge_log) // 2)

    changes = []
    changed_edges = (
        rng.sample(edges, 25)
        + [tuple(rng.sample(ids, 2)) for _ in range(40)]
        + [(7, 7)]
    )
    for change_id in range(160):
        src, dst = rng.choice(changed_edges)[:: rng.choice((1, -1))]
        op = rng.choice(["add", "remove"] * 8 + ["ADD", "remove ", "", None])
        changes += [
            (
                change_id,
                op,
                maybe_null(src),
                dst,
                maybe_null(hour(9000 + rng.randrange(4))),
            )
        ] * rng.choice((1, 1, 2))

    lines = [("odd", line) for line, *_ in EDGE_LINE_CASES] + [
        ("_no edges", "# nothing"),
        ("marked", "\N{BYTE ORDER MARK}1 2"),
    ]
    lines += [("Odd", f"{src}\t{dst}") for src, dst in edges]
    for name in ("", "a/b+c%20 \N{LATIN SMALL LETTER E WITH ACUTE}=*" * 8):
        lines += [(name, f"{src} {dst}") for src, dst in graphs.complete(range(5))]

    higher_nbrs = {
        u: {v for v in nbrs[u] if (len(nbrs[v]), v) > (len(nbrs[u]), u)} for u in nbrs
    }
    neighbor_lists = [
        (
            make_node(u),
            make_nodes(higher_nbrs[u] | ({u} if rng.random() < 0.1 else set())),
        )
        for u in sorted(nbrs)
    ]
    neighbor_lists += [
        *neighbor_lists[:5],
        ((7, 3), [(v, len(nbrs[v])) for v in nbrs[7]]),
        ((1, 1), [(2, None), (2, 4)]),
    ]
    pair_anchors = [
        (
            make_node(u),
            make_node(v),
            make_nodes(w for w in nbrs if {u, v} <= higher_nbrs[w]),
        )
        for u in sorted(nbrs)
        for v in higher_nbrs[u]
    ]
    pair_anchors += [(hi, lo, anchors) for lo, hi, anchors in pair_anchors[:30]]
    pair_anchors += [
        ((1, 1), (1, 2), [(3, 1)]),
        ((1, 1), (2, 2), [(1, 1), None]),
        ((None, 1), (2, 2), [(3, 3)]),
    ]

    memberships = [
        (maybe_null(rng.choice((7, 8, *range(12)))), maybe_null(rng.choice(ids)), None)
        for _ in range(90)
    ]
    memberships += [(-1, member, hour(1)) for member in ids[:45]] + [
        (50, member, None) for member in (800, 801, 802, 802)
    ]
    districts = ("North", "North", "North", "north", "North ", "", "South", None)
    candidate_pairs = [
        (maybe_null(rng.choice(ids)), rng.choice(ids)) for _ in range(120)
    ] + [(7, 9), (9, 7), (8, 8), (7, 8)] * 15
    return {
        "edge_log": edge_log,
        "edge_changes": changes,
        "edge_lines": [
            (name, f"part-{line_no % 2}", line_no, line)
            for line_no, (name, line) in enumerate(lines)
        ],
        "neighbor_lists": [
            (list_id, *row) for list_id, row in enumerate(neighbor_lists)
        ],
        "pair_anchors": [
            (record_id, *row) for record_id, row in enumerate(pair_anchors)
        ],
        "graph_nodes": [
            (
                u,
                rng.choice(districts),
                maybe_null(600 <= u < 620, 0.3),
                rng.random() < 0.3,
            )
            for u in ids[2:]
        ]
        + [(4242, "Unvisited", None, False)],
        "memberships": memberships + [(51, 7, None)],
        "candidate_pairs": [
            (pair_id, *pair, maybe_null(rng.random() < 0.5), rng.random() < 0.3)
            for pair_id, pair in enumerate(candidate_pairs)
        ],
        "watch_nodes": [
            (node_id, hour(0)) for node_id in (7, 7, None, 31337, graphs.LOWEST, 900)
        ],
        "lineitem": [
            (rng.randrange(50), maybe_null(rng.randrange(-3, 25))) for _ in range(170)
        ]
        + [(99, part_key) for part_key in range(10)],
    }
