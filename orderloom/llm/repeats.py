"""Exact substring deduplication, using suffix arrays built by bucket-pointer refinement.

A *window* is the first ``window_size`` bytes of a suffix. A single suffix array over the whole corpus would shuffle
tens of bytes per byte of text, so suffixes are first partitioned into buckets that keep equal windows together:

1. A window's bucket is its minimizer, the q-gram with the lowest hash. Adjacent windows usually share a minimizer,
   so they are shuffled together as one *segment* of text.
2. A segment that is alone in its bucket has no duplicates. This is determined without shuffling any text.
3. Identical segments are deduplicated and counted, so a passage costs the same regardless of its number of copies.
   Buckets that are still oversized are split again using longer q-grams.
4. Whole buckets are grouped into shards. Equal windows are adjacent in a shard's suffix array, and are compared
   byte by byte.

Hashes are used only for partitioning. Only unique windows are joined back to the documents, and each has a single
location, so frequent passages cannot skew a join. All other windows are repeats.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    merge_ranges,
    offsets_to_segment_ids,
    run_start_mask,
    hash_uint64,
)
from orderloom.llm.suffix_array import suffix_array
from orderloom.llm.tables import ROW_KEY, with_row_key, write_to_scratch, with_text
from orderloom.llm.texts import GRAM_BYTES, byte_grams, flatten_texts, chunk_batches
from orderloom.operators.joins import lookup_join

MIN_REPEAT_BYTES = 200
SHARD_BYTES = 1 << 19

# Small enough for the hashing passes over a chunk to stay in the CPU cache.
SPLIT_CHUNK_BYTES = 1 << 16

# Periodic text never changes bucket, so segments are capped at roughly this many windows.
WINDOWS_PER_SEGMENT = 512

# A run of windows is packed into one long, with its start in the high half and its stop in the low half.
HALF_BITS = 32
LOW_HALF_MASK = (1 << HALF_BITS) - 1


class _Segments(NamedTuple):
    """Runs of windows that share a bucket. ``anchors`` counts the positions in each run chosen as the minimizer."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray


def _gram_lengths(window_size: int) -> list[int]:
    """Return increasing q-gram lengths for oversized buckets. The last is the full window and needs no more splits."""
    lengths = [max(GRAM_BYTES, window_size // 3)]
    while lengths[-1] < window_size:
        lengths.append(window_size - (window_size - lengths[-1]) // 6)
    return lengths


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_length: int
) -> _Segments:
    hashes = byte_grams(data)
    for step in _doubling_steps(GRAM_BYTES, gram_length):
        hashes = hash_uint64(hashes[:-step]) + hashes[step:]
    hashes = hash_uint64(hashes).view(np.int64)

    minimizers = hashes & ~LOW_HALF_MASK | np.arange(len(hashes))
    for step in _doubling_steps(1, window_size - gram_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_run_start = run_start_mask(minimizers)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(is_run_start))[1:], offsets[rows + 1] - window_size + 1
    )
    rows, starts, stops = (values[starts < stops] for values in (rows, starts, stops))

    buckets = hashes[minimizers[starts] & LOW_HALF_MASK]
    starts, stops = starts - offsets[rows], stops - offsets[rows]
    is_run_start = run_start_mask(rows, buckets, starts // WINDOWS_PER_SEGMENT)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    return _Segments(
        rows[first], starts[first], stops[last], buckets[first], last - first + 1
    )


def _collect_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    return write_to_scratch(
        runs.groupBy(*ROW_KEY).agg(F.collect_list("run").alias(output_col))
    )


def _find_singleton_runs(
    texts: DataFrame, window_size: int, gram_length: int
) -> DataFrame:
    """Return the runs of windows that are the only entry in their bucket."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, SPLIT_CHUNK_BYTES):
            segments = _split_into_segments(
                *flatten_texts(chunk["text"]), window_size, gram_length
            )
            columns = {
                "run": segments.start << HALF_BITS | segments.stop,
                "bucket": segments.bucket,
                "anchors": segments.anchors,
            }
            yield pa.record_batch(
                {name: chunk[name].take(segments.row) for name in ROW_KEY} | columns
            )

    runs = texts.mapInArrow(
        assign_buckets, "id long, digest long, run long, bucket long, anchors long"
    )
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "run")]
    return (
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"), *location_aggs)
        .filter("anchors = 1")
    )


def _extract_shared_segments(
    chunk: pa.RecordBatch, window_size: int, gram_length: int
) -> pa.RecordBatch:
    """Return a chunk's segments with their bytes, excluding the singleton runs listed in ``lone``."""
    data, offsets = flatten_texts(chunk["text"])
    segments = _split_into_segments(data, offsets, window_size, gram_length)

    singleton_counts = chunk["lone"].value_lengths().fill_null(0).to_numpy()
    is_shared = np.ones(len(data), bool)
    is_shared[
        np.repeat(offsets[:-1], singleton_counts)
        + (chunk["lone"].flatten().to_numpy() >> HALF_BITS)
    ] = False
    is_shared = is_shared[offsets[segments.row] + segments.start]
    rows, starts, stops, buckets, _ = (values[is_shared] for values in segments)

    content = data.tobytes()
    bounds = zip(
        (offsets[rows] + starts).tolist(),
        (offsets[rows] + stops + window_size - 1).tolist(),
        strict=True,
    )
    columns = {
        "start": chunk["start"].to_numpy()[rows] + starts,
        "bucket": buckets,
        "copies": chunk["copies"].take(rows),
        "text": pa.array([content[start:stop] for start, stop in bounds], pa.binary()),
    }
    return pa.record_batch({name: chunk[name].take(rows) for name in ROW_KEY} | columns)


def _build_distinct_segments(
    texts: DataFrame, window_size: int, gram_length: int
) -> DataFrame:
    """Split texts or larger segments into deduplicated segments. A location is only valid when ``copies`` is 1."""
    aggs = [("id", "min"), ("digest", "min"), ("start", "min"), ("copies", "sum")]

    # Splitting an oversized bucket yields mostly duplicates, so pre-aggregate within the task before the shuffle.
    def split_and_deduplicate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            parts = (
                _extract_shared_segments(chunk, window_size, gram_length)
                for chunk in chunk_batches([batch], SPLIT_CHUNK_BYTES)
            )
            merged = (
                pa.Table.from_batches(parts)
                .group_by(["bucket", "text"], use_threads=False)
                .aggregate(aggs)
            )
            yield from merged.rename_columns(
                {f"{name}_{func}": name for name, func in aggs}
            ).to_batches()

    segments = texts.mapInArrow(
        split_and_deduplicate,
        "bucket long, text binary, id long, digest long, start long, copies long",
    )
    return write_to_scratch(
        segments.groupBy("bucket", "text").agg(
            *(F.expr(f"{func}({name}) AS {name}") for name, func in aggs)
        )
    )


def _split_into_bounded_buckets(
    texts: DataFrame, window_size: int, max_bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of segments in size-bounded buckets, together covering every window outside a singleton run."""
    for gram_length in _gram_lengths(window_size)[:-1]:
        segments = _build_distinct_segments(texts, window_size, gram_length)
        bucket_sizes = segments.groupBy("bucket").agg(
            F.sum(F.length("text")).alias("bytes")
        )
        oversized = write_to_scratch(
            bucket_sizes.filter(F.col("bytes") > max_bucket_bytes).select("bucket")
        )
        yield lookup_join(segments, oversized, "bucket", "anti")
        if oversized.isEmpty():
            return
        texts = lookup_join(segments, oversized, "bucket", "semi").withColumn(
            "lone", F.lit(None).cast("array<long>")
        )
    yield _build_distinct_segments(texts, window_size, window_size)


def _unique_window_mask(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the byte positions that start a window occurring only once in the shard."""
    grams = byte_grams(data)
    sorted_suffixes = suffix_array(grams, GRAM_BYTES, window_size)
    is_unique = (
        np.arange(len(data)) + window_size
        <= offsets[1:][offsets_to_segment_ids(offsets)]
    )
    windows = sorted_suffixes[is_unique[sorted_suffixes]]

    left, right = windows[:-1], windows[1:]
    for offset in (
        window_size - GRAM_BYTES,
        *range(0, window_size - GRAM_BYTES, GRAM_BYTES),
    ):
        is_equal = grams[left + offset] == grams[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_unique[left] = is_unique[right] = False
    return is_unique


def _find_unique_runs(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows that share a bucket with others but have no duplicates."""

    def process_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_texts(shard["text"].combine_chunks())
        is_unique = _unique_window_mask(data, offsets, window_size) & np.repeat(
            shard["copies"].to_numpy() == 1, np.diff(offsets)
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[rows] - offsets[rows]
        return (
            shard.select(ROW_KEY)
            .take(rows)
            .append_column(
                "run", pa.array((starts + shift) << HALF_BITS | stops + shift)
            )
        )

    num_shards = (
        segments.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    sharded_segments = segments.withColumn(
        "shard", F.pmod(F.xxhash64("bucket"), F.lit(num_shards))
    )
    return sharded_segments.groupBy("shard").applyInArrow(
        process_shard, "id long, digest long, run long"
    )


def _find_repeated_spans(
    text_size: int, unique_runs: np.ndarray, window_size: int
) -> list[tuple[int, int]]:
    """Return the byte ranges covered by the windows outside a text's unique runs."""
    runs = np.sort(unique_runs)
    starts = np.concatenate(([0], runs & LOW_HALF_MASK))
    stops = np.concatenate((runs >> HALF_BITS, [text_size - window_size + 1]))
    starts, stops = merge_ranges(
        starts[starts < stops], stops[starts < stops] + window_size - 1
    )
    return list(zip(starts.tolist(), stops.tolist(), strict=True))


def _with_repeated_spans(
    docs: DataFrame, window_size: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    """Return each ``doc`` with its repeated ``spans`` and the bytes ``kept`` after removing them."""
    if window_size < GRAM_BYTES:
        raise ValueError(f"Repeats must be at least {GRAM_BYTES} bytes long.")

    @F.arrow_udf("spans array<struct<start: long, stop: long>>, kept binary")
    def strip_repeats(texts: pa.Array, unique_runs: pa.Array) -> pa.Array:
        spans_per_text, kept_texts = [], []
        for text, runs in zip(texts, unique_runs, strict=True):
            content = text.as_py() or b""
            spans_per_text.append(
                spans := _find_repeated_spans(
                    len(content), runs.values.to_numpy(), window_size
                )
            )
            bounds = [0, *(bound for span in spans for bound in span), len(content)]
            parts = (
                content[start:stop]
                for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
            )
            kept_texts.append(
                b"".join(
                    part.decode(errors="ignore").encode() if whole_characters else part
                    for part in parts
                )
            )
        span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
        fields = [
            pa.array(spans_per_text, pa.list_(span_type)),
            pa.array(kept_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["spans", "kept"])

    keyed_docs = with_row_key(docs)
    content = F.col("doc.text").cast("binary")
    texts = keyed_docs.select(*ROW_KEY, content.alias("text"))
    singletons_by_doc = _collect_runs_by_document(
        _find_singleton_runs(texts, window_size, _gram_lengths(window_size)[0]), "lone"
    )

    unsplit_texts = texts.join(singletons_by_doc, ROW_KEY, "left").selectExpr(
        "*", "0L AS start", "1L AS copies"
    )
    segments = reduce(
        DataFrame.unionByName,
        _split_into_bounded_buckets(unsplit_texts, window_size, shard_bytes // 2),
    )
    unique_by_doc = _collect_runs_by_document(
        _find_unique_runs(segments, window_size, shard_bytes), "unique"
    )

    runs = F.flatten(F.array_compact(F.array("lone", "unique")))
    docs_with_runs = keyed_docs.join(singletons_by_doc, ROW_KEY, "left").join(
        unique_by_doc, ROW_KEY, "left"
    )
    return docs_with_runs.select(
        "doc", strip_repeats(content, runs).alias("found")
    ).select("doc", "found.*")


def find_repeats(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``spans`` (start, stop) of repeated bytes in
    the UTF-8 text, and the bytes ``kept``. All occurrences count, including overlapping ones and those within a
    single text, but matches never cross document boundaries. Null or short texts have no spans. Duplicate rows count
    as copies of each other, and rows with a null or duplicate id get no special treatment.

    ``shard_bytes`` is the amount of text per suffix array. It does not affect the result.
    """
    docs_with_spans = _with_repeated_spans(
        docs, min_length, shard_bytes, whole_characters=False
    )
    return docs_with_spans.selectExpr(
        "doc.doc_id",
        "bigint(coalesce(octet_length(doc.text), 0)) AS n_bytes",
        "spans",
        "kept",
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats``, along with any character split by a span boundary.

    Documents that lose all their text are dropped. Documents without repeats, including empty ones, are unchanged.
    """
    docs_with_spans = _with_repeated_spans(
        docs, min_length, shard_bytes, whole_characters=True
    )
    cleaned_doc = with_text(docs, F.col("kept").cast("string"))
    # Evaluate the UDF once per text. A filter would be pushed down with its own copy of the UDF.
    output_docs = F.when(F.size("spans") == 0, F.array("doc")).when(
        F.length("kept") > 0, F.array(cleaned_doc)
    )
    return docs_with_spans.select(F.inline(output_docs))
