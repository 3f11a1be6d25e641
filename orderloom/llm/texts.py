"""Executor-side helpers for text columns: size-bounded chunking, flat byte buffers and word tokenization."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.arrays import slice_by_size

CHUNK_BYTES = 2 << 20

# Per-row memory overhead, which applies even if the text is empty.
ROW_BYTES = 64

SPACE = ord(" ")
GRAM_BYTES = 8


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        b" " if is_separator(character) else character.lower()
        for character in characters
    )


# Byte translation tables that lowercase A-Z and map word separators to spaces.
NON_WHITESPACE = _build_translation_table(bytes.isspace)
ALPHANUMERIC = _build_translation_table(
    lambda character: character.isascii() and not character.isalnum()
)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of up to roughly ``max_bytes`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in text_slices(batch["text"], max_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    returns: str,
    text: Column | str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in text_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, returns)(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def flatten_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte buffer plus offsets, with each text wrapped in ``before`` and ``after``."""
    binary_type = pa.large_binary()
    texts = texts.cast(binary_type).fill_null(b"")
    if before or after:
        texts = pc.binary_join_element_wise(
            pa.scalar(before, binary_type), pa.scalar(after, binary_type), texts
        )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def translate_bytes(data: np.ndarray, translation_table: bytes) -> np.ndarray:
    """Map each byte through the translation table."""
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8)


def byte_grams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte n-gram at each position as an order-preserving uint64, zero-padded past the last byte."""
    padded = np.concatenate((data, np.zeros(GRAM_BYTES, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def leading_bytes(grams: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
    """Return the first ``num_bytes`` (1 to 8) bytes of each byte n-gram."""
    return grams >> np.uint64(8 * (GRAM_BYTES - num_bytes))


class Words(NamedTuple):
    """Tokenized texts in a flat byte buffer, with a single space after each word.

    Word ``i`` begins at ``data[starts[i]]``, and text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array, without trailing spaces."""
        return to_binary_array(
            self.data[self.data != SPACE], self.starts - np.arange(len(self.starts))
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into lowercase words using the ``NON_WHITESPACE`` or ``ALPHANUMERIC`` translation table."""
    data, offsets = flatten_texts(texts, after=b" ")
    data = translate_bytes(data, translation_table)
    in_word = data != SPACE
    prev_in_word = np.roll(in_word, 1)
    word_offsets = np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), offsets)
    data = data[in_word | prev_in_word]
    return Words(
        data, np.concatenate(([0], np.flatnonzero(data == SPACE) + 1)), word_offsets
    )
