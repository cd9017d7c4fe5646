"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "\n\nTwo  WORDS\n",
    "ÉCOLE İstanbul straße\xa0 no\u3000 break\x85x \x1c \x00 e\u0301 😀 数据分析师。It's <|endoftext|> ok, x.y",
]
# Output and intermediate column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = [
    "key_id",
    "key_hash",
    "_input_0",
    "_salt",
    "kept",
    "N_Words",
    "cleaned",
    "dropped",
    "n_lines",
    "spans",
    "edits",
    "label",
    "fingerprint",
    "start",
    "length",
    "held_out",
    "sections",
    "count",
    "a.b",
]


def create_docs_df(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text)`` rows with the given number of partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs):
    """Add a null or constant column for each name in ``CONFLICTING_COLUMNS``."""
    exprs = (
        f"{'CAST(NULL AS STRING)' if i % 2 else i} AS `{name}`"
        for i, name in enumerate(CONFLICTING_COLUMNS)
    )
    return docs.selectExpr("*", *exprs)


def random_text(seed, n_words, vocabulary=3000):
    """Generate sentences of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioubdklm")
    random_words = (
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter)
        for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1)
        for i, word in enumerate(random_words)
    )


def edge_case_rows(long_text_words=30_000):
    """Odd and long texts, a repeated row, an id with two texts, null ids and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, random_text("long", long_text_words)),
        (9101, "x" * 20_000),
        *[(9102, random_text("twice", 70))] * 2,
        (9103, random_text("one", 60)),
        (9103, random_text("other", 60)),
        (None, random_text("no id", 60)),
        (None, None),
        (-(2**63), random_text("least", 60)),
        (2**63 - 1, random_text("most", 60)),
    ]


def words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase A-Z only, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()
