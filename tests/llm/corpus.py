"""Small synthetic corpora and Python reference implementations for checking results."""

import re
from random import Random

import numpy as np

from orderloom.runtime import create_small_df

# Column names the operators use internally. Input tables must be able to use them without collisions.
COLLIDING_COLUMNS = "id digest doc row node fingerprint score spans kept lone unique size label copy taken rank passes".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "É ß \U0001f600 ￿ \x00 a\x0bb",
    "12 34",
]


def generate_text(seed, num_words=60, vocabulary=5000):
    """Generate random words deterministically from a seed."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from tuples, or texts numbered from 0, with extra columns to expose name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_small_df(spark, rows, schema)
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in (*COLLIDING_COLUMNS, "a.b")
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).repartition(partitions)


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def whitespace_tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", to_lowercase_bytes(text))


def alphanumeric_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lowercase_bytes(text))


def reference_connected_components(node_ids, adjacency):
    """Return the smallest ID reachable from each node, given an adjacency matrix."""
    component_ids = np.array(node_ids)
    while True:
        min_neighbor_ids = np.where(
            adjacency, component_ids, component_ids[:, None]
        ).min(axis=1)
        if (min_neighbor_ids >= component_ids).all():
            return component_ids.tolist()
        component_ids = np.minimum(component_ids, min_neighbor_ids)
