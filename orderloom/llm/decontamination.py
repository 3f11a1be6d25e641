"""Benchmark contamination detection by binary search over word-level suffix arrays of the training documents.

Each task builds a suffix array for one shard of its documents at a time and looks up every suffix of every
benchmark item in it. The search never shuffles the corpus. The benchmark is broadcast in size-limited blocks, with
one pass over the corpus per block.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    build_struct_lists,
    merge_ranges,
    offsets_to_segment_ids,
    run_start_mask,
    expand_ranges,
)
from orderloom.llm.suffix_array import suffix_array
from orderloom.llm.tables import ROW_KEY, with_row_key, write_to_scratch
from orderloom.llm.texts import ALPHANUMERIC, chunk_batches, split_words
from orderloom.operators.numbering import with_exclusive_prefix_sum

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

# Counts the words in the union of the passages, which must be sorted.
COVERED_WORDS_SQL = """
    aggregate(passages, struct(0L AS words, 0L AS reach),
        (so_far, passage) -> struct(
            so_far.words + greatest(0, passage.stop - greatest(passage.start, so_far.reach)) AS words,
            greatest(so_far.reach, passage.stop) AS reach),
        so_far -> so_far.words)
"""


class _EncodedTexts(NamedTuple):
    """Texts encoded as 1-based word ids into ``vocabulary``. Each text ends with a 0 and is delimited by ``offsets``."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


def _encode_texts(texts: pa.Array) -> _EncodedTexts:
    words = split_words(texts, ALPHANUMERIC)
    encoded = words.array().dictionary_encode()
    word_ids = np.insert(encoded.indices.to_numpy() + 1, words.first[1:], 0)
    return _EncodedTexts(
        word_ids, words.first + np.arange(len(words.first)), encoded.dictionary
    )


class _Shard:
    """Training documents and their word-level suffix array, sorted to the depth that the longest item requires."""

    def __init__(self, rows: pa.RecordBatch, items: _EncodedTexts) -> None:
        self.rows = rows
        self.items = items
        self.words = _encode_texts(rows["text"])
        bits = max(8, len(self.words.vocabulary).bit_length())
        ngram_length = 63 // bits
        n_tokens = len(self.words.numbers)
        padded = np.pad(self.words.numbers.astype(np.int64), (0, ngram_length))
        ngrams = reduce(
            lambda acc, offset: acc << bits | padded[offset : offset + n_tokens],
            range(ngram_length),
            0,
        )
        self.order = suffix_array(ngrams, ngram_length, np.diff(items.offsets).max())

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (active := low < high).any():
            mid = (low + high) // 2
            is_less = (
                self.words.numbers.take(
                    self.order.take(mid, mode="clip") + offset, mode="clip"
                )
                < targets
            )
            low = np.where(active & is_less, mid + 1, low)
            high = np.where(is_less, high, mid)
        return low

    def matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each prefix length from 1 up, the item suffixes that match to that length, and their suffix array ranges."""
        shard_word_ids = (
            pc.index_in(self.items.vocabulary, self.words.vocabulary)
            .fill_null(-2)
            .to_numpy()
            + 1
        )
        word_ids = np.concatenate(([-1], shard_word_ids))[self.items.numbers]
        suffixes = np.flatnonzero(word_ids > 0)
        low, high, length = (
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(self.order)),
            0,
        )
        while len(suffixes):
            targets = word_ids[suffixes + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            suffixes, low, high = [
                values[low < high] for values in (suffixes, low, high)
            ]
            length += 1
            yield length, suffixes, low, high


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[_Shard, pa.Array], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Call ``search_fn(shard, item_ids)`` for every document shard and benchmark block, and union the results."""
    texts = with_row_key(docs).selectExpr(
        *ROW_KEY, "bigint(doc.doc_id) AS doc_id", "string(doc.text) AS text"
    )
    # An empty placeholder item matches nothing and guarantees one pass even if the benchmark is empty.
    placeholder = benchmark.sparkSession.range(1).selectExpr("NULL", "''")
    items = (
        benchmark.selectExpr("item_id", "coalesce(text, '') AS text")
        .union(placeholder)
        .distinct()
    )
    items = with_exclusive_prefix_sum(
        items, F.octet_length("text") + 1, "before", ["item_id", "text"]
    )
    items = write_to_scratch(
        items.withColumn("block", F.expr(f"before div {block_bytes}"))
    )

    def search_block(block: int) -> DataFrame:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            items.filter(F.col("block") == block).toArrow()
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = (
                broadcast_items.value[name].combine_chunks()
                for name in ("item_id", "text")
            )
            encoded_items = _encode_texts(item_texts)
            for rows in chunk_batches(batches, SHARD_BYTES):
                yield search_fn(_Shard(rows.sort_by("doc_id"), encoded_items), item_ids)

        results = write_to_scratch(
            texts.mapInArrow(
                search_partition,
                schema.format(item_id=items.schema["item_id"].dataType.simpleString()),
            )
        )
        broadcast_items.destroy()
        return results

    blocks = [row.block for row in items.select("block").distinct().collect()]
    return reduce(DataFrame.union, map(search_block, blocks))


def _find_shard_passages(
    shard: _Shard, item_ids: pa.Array, window: int
) -> pa.RecordBatch:
    """Return each document's word count, longest match, and the passages covered by each item's matching windows."""
    item_by_position = offsets_to_segment_ids(shard.items.offsets)
    window_sizes = np.minimum(np.diff(shard.items.offsets) - 1, window)
    match_lengths = np.zeros(len(shard.order), np.int64)
    hits = [np.empty((0, 3), np.int64)]
    for length, suffixes, low, high in shard.matches():
        items = item_by_position[suffixes]
        hits.append(np.column_stack((items, low, high))[window_sizes[items] == length])
        # Suffix array ranges for one length are identical or disjoint, so the expansion never exceeds the shard size.
        covers_window = window_sizes[items] <= length
        starts, first_indices = np.unique(low[covers_window], return_index=True)
        match_lengths[
            shard.order[expand_ranges(starts, high[covers_window][first_indices])]
        ] = length

    hits = np.unique(np.concatenate(hits), axis=0)
    passages = [np.empty((0, 3), np.int64)]
    for ranges in np.split(hits, np.flatnonzero(run_start_mask(hits[:, 0])))[1:]:
        item = ranges[0, 0]
        positions = np.sort(shard.order[expand_ranges(ranges[:, 1], ranges[:, 2])])
        starts, stops = merge_ranges(positions, positions + window_sizes[item])
        passages.append(
            np.column_stack((starts, stops - starts, np.full_like(starts, item)))
        )

    positions, sizes, items = np.unique(np.concatenate(passages), axis=0).T
    rows, starts = shard.words.locate(positions)
    columns = {
        "n_words": np.diff(shard.words.offsets) - 1,
        "longest_match": np.maximum.reduceat(match_lengths, shard.words.offsets[:-1]),
        "passages": build_struct_lists(
            rows,
            len(shard.rows),
            start=starts,
            stop=starts + sizes,
            item_id=item_ids.take(items),
        ),
    }
    return pa.record_batch(
        {name: shard.rows[name] for name in (*ROW_KEY, "doc_id")} | columns
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    schema = """id long, digest long, doc_id long, n_words long, longest_match long,
        passages array<struct<start: long, stop: long, item_id: {item_id}>>"""
    results = _search_shards(
        docs,
        benchmark,
        partial(_find_shard_passages, window=window),
        schema,
        block_bytes,
    )
    passages = F.sort_array(F.array_distinct(F.flatten(F.collect_set("passages"))))
    by_doc = results.groupBy(*ROW_KEY, "doc_id", "n_words")
    return by_doc.agg(
        F.max("longest_match").alias("longest_match"), passages.alias("passages")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find passages matching ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.

    ``benchmark`` must have ``item_id`` and ``text``. Returns one row per document: ``doc_id``, ``n_words``,
    ``passages`` (start, stop, item_id) as 0-based word offsets, ``n_hit`` (the number of words they cover), and
    ``longest_match`` (in words, or 0 if nothing matches).

    Null texts have no words. Duplicate documents or items count once; distinct rows that share an id, and rows
    with a null id, are searched normally.
    """
    results = _compute_contamination(docs, benchmark, window, block_bytes)
    return results.select(
        "doc_id",
        "n_words",
        F.expr(COVERED_WORDS_SQL).alias("n_hit"),
        "longest_match",
        "passages",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match and return the rest unchanged."""
    contaminated_keys = (
        _compute_contamination(docs, benchmark, window, block_bytes)
        .filter("longest_match > 0")
        .select(*ROW_KEY)
    )
    return (
        with_row_key(docs)
        .join(write_to_scratch(contaminated_keys), ROW_KEY, "anti")
        .select("doc.*")
    )


def _find_longest_shard_matches(
    shard: _Shard, item_ids: pa.Array, min_words: int
) -> pa.RecordBatch:
    lengths, positions = np.zeros((2, len(shard.items.numbers)), np.int64)
    order = np.append(shard.order, 0)
    for length, suffixes, low, high in shard.matches():
        if length >= min_words and len(suffixes):
            starts, first_indices, range_indices = np.unique(
                low, return_index=True, return_inverse=True
            )
            min_positions = np.minimum.reduceat(
                order, np.column_stack((starts, high[first_indices])).ravel()
            )[::2]
            lengths[suffixes], positions[suffixes] = (
                length,
                min_positions[range_indices],
            )

    matched = np.flatnonzero(lengths)
    items, item_words = shard.items.locate(matched)
    rows, doc_words = shard.words.locate(positions[matched])
    columns = [
        item_ids.take(items),
        item_words,
        lengths[matched],
        shard.rows["doc_id"].take(rows),
        doc_words,
    ]
    return pa.record_batch(
        columns, ["item_id", "item_word", "length", "doc_id", "doc_word"]
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each item suffix, find its longest prefix of at least ``min_words`` words that occurs in any document.

    Returns one row per ``item_id`` and ``item_word``, with the match's ``length``, ``doc_id`` and ``doc_word``. Ties
    are broken by lowest ``doc_id``, then earliest position. Documents with a null id are excluded because their
    matches could not be traced back to them.
    """
    schema = (
        "item_id {item_id}, item_word long, length long, doc_id long, doc_word long"
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    matches = _search_shards(
        docs_with_id,
        benchmark,
        partial(_find_longest_shard_matches, min_words=min_words),
        schema,
        block_bytes,
    )
    best_match = F.expr(
        "min_by(struct(length, doc_id, doc_word), struct(-length, doc_id, doc_word)) AS best"
    )
    return (
        matches.groupBy("item_id", "item_word")
        .agg(best_match)
        .select("item_id", "item_word", "best.*")
    )
