"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size key line lines length kept host group weight count rank_no start first block part "
    "n_words n_rows component_id label taken _salt _cut _change"
).split()
_SYLLABLES = "ka lo mi ne su tar vel dor in os é ñu 文".split()


def generate_text(seed, num_words):
    """Generate random text; different seeds rarely share more than a few consecutive words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, records):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else "web", None)
        for row in records
    ]
    return create_df(spark, padded_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_edge_case_records():
    """Return edge-case document records.

    Covers nulls in every column; empty, blank and very long texts; ties; and duplicate rows and IDs.
    """
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", ""),
        (4, "word", "web"),
        (5, generate_text(5, 60), "web"),
        (5, generate_text(5, 60), "web"),
        (6, generate_text(5, 60), None),
        (7, "a " + generate_text(7, 40), "books"),
        (7, "b " + generate_text(8, 90), "books"),
        (None, generate_text(9, 30), "web"),
        (-8, "\n".join(generate_text(line, 100) for line in range(100, 400)), "books"),
        (2**62, "x" * 50_000 + "\x00 \U0001f600\u00a0y", "web"),
    ]


def get_texts_by_id(records):
    """Map each non-null document ID to its lexicographically smallest text, with nulls last."""
    texts = {}
    for doc_id, text, *_ in sorted(
        records, key=lambda row: (row[1] is None, row[1] or "")
    ):
        if doc_id is not None:
            texts.setdefault(doc_id, text)
    return dict(sorted(texts.items()))


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_by_id(df, id_column="doc_id"):
    """Collect a DataFrame into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_tables(folder, **tables):
    """Write DataFrames as Parquet tables in a source folder and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(Path(folder) / f"{name}.parquet"))
    return str(folder)
