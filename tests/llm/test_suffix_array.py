"""Test suffix array construction by bucket-pointer refinement against a naive suffix sort."""

from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import suffix_array as module
from orderloom.llm.texts import byte_grams, leading_bytes

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"ab" * 9, b"a" * 30]), max_size=40
).map(b"".join)


@settings(deadline=None, max_examples=300, database=None)
@given(
    REPETITIVE_BYTES,
    st.integers(1, 8),
    st.integers(1, 1500),
    st.sampled_from([1, 7, 1000]),
)
def test_suffixes_are_sorted_to_the_given_depth(
    text, gram_length, depth, suffixes_per_step
):
    grams = leading_bytes(byte_grams(np.frombuffer(text, np.uint8)), gram_length)
    with patch.object(module, "STEP_SUFFIXES", suffixes_per_step):
        suffix_offsets = module.suffix_array(grams, gram_length, depth).tolist()
    assert sorted(suffix_offsets) == list(range(len(text)))
    prefixes = [text[start : start + depth].rstrip(b"\0") for start in suffix_offsets]
    assert prefixes == sorted(prefixes)
