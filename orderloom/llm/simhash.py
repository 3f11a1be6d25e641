"""Near-duplicate detection with SimHash: texts that share most of their shingles get similar 64-bit fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import expand_ranges
from orderloom.llm.tables import (
    ROW_KEY,
    with_row_key,
    deduplicate_by_row_key,
    write_to_scratch,
)
from orderloom.llm.texts import NON_WHITESPACE, split_words, apply_text_udf
from orderloom.llm.vantage_points import find_spanning_edges
from orderloom.operators.components import with_components
from orderloom.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, NON_WHITESPACE)
    word_counts = np.diff(words.first)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    shingle_starts = expand_ranges(words.first[:-1], words.first[:-1] + shingle_counts)
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, words.first[text_ids + 1]
    )

    content = words.data.tobytes()
    bounds = zip(
        words.starts[shingle_starts].tolist(),
        (words.starts[shingle_stops] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(content[start:stop], HASH_SEED)
            for start, stop in bounds
        ],
        np.uint64,
    )

    # Building a histogram for each of the eight hash bytes is much cheaper than counting all 64 bits individually.
    bit_counts = [
        np.bincount(text_ids * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(np.int64)
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long. A bit is set if more than half of the shingles' XXH64 hashes have it set.

    A shingle is ``shingle_words`` consecutive words, joined by single spaces with A-Z lowercased. Repeated shingles
    count each time. A text with fewer words is a single shingle. A null text or one without words has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def _assign_duplicate_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("doc.text", shingle_words).alias("fingerprint")
    hashed_docs = write_to_scratch(
        keyed_docs.select(*ROW_KEY, F.expr("bigint(doc.doc_id) AS doc_id"), fingerprint)
    )
    # Exact duplicates share a fingerprint, so only the lowest id per fingerprint enters the neighbor search.
    nodes = write_to_scratch(
        hashed_docs.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    components = with_components(
        nodes, "node", find_spanning_edges(nodes, max_distance), "component_id"
    )
    return lookup_join(hashed_docs, components.drop("node"), "fingerprint", "left")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its group. Texts
    without words form one group. A row with a null id adds no edges; it joins the group of a document with an
    identical fingerprint, and otherwise has no group.
    """
    return _assign_duplicate_groups(
        with_row_key(docs), shingle_words, max_distance
    ).select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each group from ``find_near_duplicate_groups``, plus ungrouped documents.

    Duplicate rows, and rows that share a group and an id, are reduced to one row, chosen independently of row order.
    """
    keyed_docs = with_row_key(docs, whole_rows=True)
    candidates = _assign_duplicate_groups(
        keyed_docs, shingle_words, max_distance
    ).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ungrouped_key = F.when(F.col("doc_id").isNull(), F.col("fingerprint"))
    keys_to_keep = (
        candidates.groupBy("id", ungrouped_key)
        .agg(F.min("digest").alias("digest"))
        .select(*ROW_KEY)
    )
    return deduplicate_by_row_key(
        keyed_docs.join(write_to_scratch(keys_to_keep), ROW_KEY, "semi")
    ).select("doc.*")
