"""Helpers for building test documents. All words and languages are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
VECTOR_COLUMNS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
ITEM_COLUMNS = {"item_id": pa.int64(), "text": pa.string()}
LABEL_COLUMNS = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}

SYLLABLES = {
    "aa": "ka ti mo ra nu se lo pi da we".split(),
    "bb": "schö eng ber üch tz ein lich ung pf keit".split(),
    "cc": "ду ша ми ро ен ть жи вы ко ль".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id tag _id _tag row node key marks _marks leaf plan cell serial number each n count first group
    _fields paths fences words shard term bundle item slots size position edits label sentence cues""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def prose(n_words, seed, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_near_duplicate(text, n_edits, seed):
    """Return a near duplicate of ``text`` with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{rng.randrange(3)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(doc_id, text, lang, source)`` rows with nulls, empty and very long texts, and duplicate rows and IDs."""
    duplicate_text = prose(30, "twice")
    return [
        (9001, None, "aa", "s0"),
        (9002, "", None, None),
        (9003, " \t\n\x0b\x0c\r ", "aa", None),
        (9004, "One", None, "s0"),
        (9005, "oNE", "aa", "s0"),
        (
            9006,
            "Ä \N{NO-BREAK SPACE} a\x1cb\x85c 😀 \x00 e\N{COMBINING ACUTE ACCENT} İ",
            "bb",
            "s1",
        ),
        (9007, "x" * 70_000, "aa", "s1"),
        (9008, prose(40_000, "long"), "aa", "s1"),
        (9009, duplicate_text, "aa", "s0"),
        (9009, duplicate_text, "aa", "s0"),
        (9010, prose(25, "one id"), "aa", "s0"),
        (9010, prose(25, "same id"), "aa", "s0"),
        (None, prose(25, "no id"), "aa", "s0"),
        (None, None, None, None),
        (-(2**63), "123 ... 456", "aa", "s0"),
    ]


def table(columns, rows):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_df(spark, rows, columns=DOCUMENT_COLUMNS, n_partitions=3):
    """Create a DataFrame with ``n_partitions`` partitions and an extra column per name in ``CONFLICTING_COLUMNS``."""
    rows = table(columns, rows)
    for name in CONFLICTING_COLUMNS:
        rows = rows.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(rows).repartition(n_partitions)


def assert_extra_columns_preserved(df):
    assert [
        tuple(row) for row in df.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [tuple(CONFLICTING_COLUMNS)]


def write_tables(
    folder, documents=(), pages=(), embeddings=(), benchmark=(), labels=()
):
    folder.mkdir(exist_ok=True)
    tables = {
        "documents": (DOCUMENT_COLUMNS, documents),
        "pages": (PAGE_COLUMNS, pages),
        "embeddings": (VECTOR_COLUMNS, embeddings),
    }
    tables |= {
        "benchmark": (ITEM_COLUMNS, benchmark),
        "labels": (LABEL_COLUMNS, labels),
    }
    for name, (columns, rows) in tables.items():
        pq.write_table(table(columns, rows), folder / f"{name}.parquet")
    return str(folder)
