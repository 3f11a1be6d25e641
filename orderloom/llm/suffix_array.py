"""Suffix array construction for a single shard, using bucket-pointer refinement.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

import numpy as np

from orderloom.llm.arrays import run_start_mask, slice_by_size

# Buckets are refined in vectorized batches of roughly this many suffixes.
STEP_SUFFIXES = 1 << 15


def _split_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes in ``slots`` by key and update their bucket pointers in place. Return the slots still tied."""
    sort_indices = np.argsort(sort_keys)
    order[slots] = suffixes = order[slots][sort_indices]
    is_bucket_start = run_start_mask(sort_keys[sort_indices])
    pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
    return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]


def suffix_array(grams: np.ndarray, gram_length: int, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    ``grams`` holds an order-preserving encoding of the ``gram_length`` symbols at each position. Equal grams form the
    initial buckets, and each suffix points to its bucket's first slot. Each bucket is then sorted by the pointers of
    the suffixes one gram ahead, remaining ties by those two grams ahead, and so on. Pointers are updated in place, so
    later buckets benefit from the refinement of earlier ones.
    """
    num_suffixes = len(grams)
    order = np.arange(num_suffixes)
    # Decreasing sentinel pointers past the end sort a suffix before any longer suffix that it is a prefix of.
    pointers = np.concatenate((order, -1 - np.arange(depth)))
    tied_slots = _split_buckets(order, pointers, np.arange(num_suffixes), grams)

    bucket_offsets = np.append(
        np.flatnonzero(run_start_mask(pointers[order[tied_slots]])), len(tied_slots)
    )
    for batch in slice_by_size(np.diff(bucket_offsets), STEP_SUFFIXES):
        slots = tied_slots[bucket_offsets[batch.start] : bucket_offsets[batch.stop]]
        offset = gram_length
        while len(slots) and offset < depth:
            suffixes = order[slots]
            sort_keys = pointers[suffixes] * len(pointers) + pointers[suffixes + offset]
            slots = _split_buckets(order, pointers, slots, sort_keys)
            offset = offset + gram_length
    return order
