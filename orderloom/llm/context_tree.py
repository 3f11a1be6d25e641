"""Language model scoring with byte-level context-tree weighting (CTW) and a word unigram baseline.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties" (1995).

Each byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of its byte, has its
own context tree, which branches on the preceding bytes. A node averages its Krichevsky-Trofimov (KT) estimate with
the product of its children's probabilities, so the root is a mixture of all models up to the maximum depth.

The weights depend only on counts, not on the order of the texts, so the trees are stored as tables: one aggregation
per level in the bottom-up pass, and one join per level in the top-down pass.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import offsets_to_segment_ids, expand_ranges
from orderloom.llm.tables import write_to_scratch
from orderloom.llm.texts import (
    GRAM_BYTES,
    NON_WHITESPACE,
    byte_grams,
    flatten_texts,
    leading_bytes,
    split_words,
    translate_bytes,
)
from orderloom.llm.token_tables import (
    BROADCAST_BYTES,
    TokenValues,
    count_tokens,
    with_token_sums,
)

DEPTH = 4
SMOOTHING = 0.1

# This byte never occurs in UTF-8. It pads the context before a text and is encoded once as the end-of-text marker.
BOUNDARY = b"\xff"
LOWER_CASE_TABLE = bytes(range(256)).lower()

# Stirling's series is accurate to double precision for arguments of about this size and larger.
STIRLING_SHIFT = 12


def _tokenize_bytes_with_context(
    texts: pa.Array, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte into the lowest byte of an integer token, with its context in the higher bytes."""
    data, offsets = flatten_texts(texts, BOUNDARY * depth, BOUNDARY)
    ngrams = byte_grams(translate_bytes(data, LOWER_CASE_TABLE))[
        expand_ranges(offsets[:-1], offsets[1:] - depth)
    ]
    return pa.array(
        leading_bytes(ngrams, depth + 1).view(np.int64)
    ), offsets_to_segment_ids(offsets - depth * np.arange(len(offsets)))


def _tokenize_words_with_eos(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty token as the end-of-text marker."""
    words = split_words(texts, NON_WHITESPACE)
    n_words = words.first[-1]
    tokens = pa.concat_arrays([words.array().cast(pa.binary()), pa.array([b""])])
    indices = np.insert(np.arange(n_words), words.first[1:], n_words)
    return tokens.take(indices), offsets_to_segment_ids(
        words.first + np.arange(len(words.first))
    )


def _log_gamma(value: str) -> str:
    x = f"({value} + {STIRLING_SHIFT})"
    series = f"(1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / {x} / {x}) / {x} / {x}) / {x} / {x}) / {x}"
    rising_factorial = " * ".join(
        f"({value} + {step})" for step in range(STIRLING_SHIFT)
    )
    return f"(({x} - 0.5D) * ln({x}) - {x} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"


LOG_KT = f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')} - {_log_gamma('zeros + ones + 1D')} - ln(pi())"


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows. ``node`` replaces its lowest byte with a 1 followed by the preceding bits."""
    return ngrams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "*",
        "token & ~255 | shiftright(token & 255 | 256, place + 1) AS node",
        "bit_get(token, place) = 1 AS is_one",
    )


def _parent_node(depth: int) -> Column:
    """Return the parent of a node at ``depth`` by dropping its oldest context byte."""
    return F.col("node").bitwiseAND((1 << 8 * depth) - 1)


def _compute_level_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return one table per level, roots first, with each node's counts and the mixture weight of its ``own`` estimate."""
    counts = [
        F.expr("sum(if(is_one, 0, count)) AS zeros"),
        F.expr("sum(if(is_one, count, 0)) AS ones"),
    ]
    levels = [
        write_to_scratch(decisions.groupBy("node").agg(*counts)).selectExpr(
            "*", f"{LOG_KT} AS weighted", "1D AS own"
        )
    ]
    for child_depth in range(depth, 0, -1):
        sums = [
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("children"),
        ]
        nodes = (
            levels[0]
            .groupBy(_parent_node(child_depth).alias("node"))
            .agg(*sums)
            .selectExpr("*", f"{LOG_KT} AS estimate")
        )
        log_sum_exp_sql = (
            "greatest(estimate, children) + log1p(exp(-abs(estimate - children)))"
        )
        weight_sql = "1 / (1 + exp(children - estimate)) AS own"
        levels.insert(
            0,
            write_to_scratch(
                nodes.selectExpr(
                    "node",
                    "zeros",
                    "ones",
                    f"{log_sum_exp_sql} - ln(2) AS weighted",
                    weight_sql,
                )
            ),
        )
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities as weighted sums of the estimates along its path."""
    mixture_exprs = [
        "zero + unspent * own * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
        "one + unspent * own * (ones + 0.5D) / (zeros + ones + 1) AS one",
        "unspent * (1 - own) AS unspent",
    ]
    probabilities = (
        levels[0]
        .selectExpr("*", "0D AS zero", "0D AS one", "1D AS unspent")
        .selectExpr("node", *mixture_exprs)
    )
    for depth, level in enumerate(levels[1:], 1):
        paths = level.withColumn("parent", _parent_node(depth)).join(
            probabilities.withColumnRenamed("node", "parent"), "parent"
        )
        probabilities = paths.selectExpr("node", *mixture_exprs)
    return probabilities


def byte_code_lengths(texts: DataFrame, depth: int = DEPTH) -> TokenValues:
    """Compute the code length in ``bits`` of each byte of ``text`` given its context, fitting on the ``training`` rows."""
    if not 0 <= depth < GRAM_BYTES:
        raise ValueError(f"Contexts have from 0 to {GRAM_BYTES - 1} bytes.")

    def tokenize(chunk: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _tokenize_bytes_with_context(chunk, depth)

    decisions = _explode_bit_decisions(count_tokens(texts, tokenize, "long"))
    by_token = decisions.join(
        _compute_leaf_probabilities(_compute_level_weights(decisions, depth)), "node"
    ).groupBy("token", "uses")
    return TokenValues(
        write_to_scratch(
            by_token.agg(F.expr("-sum(log2(if(is_one, one, zero))) AS bits"))
        ),
        tokenize,
    )


def word_scores(texts: DataFrame, smoothing: float = SMOOTHING) -> TokenValues:
    """Compute each word's ``base_score`` (log10 smoothed unigram probability) and ``known`` flag (seen in training)."""
    words = count_tokens(texts, _tokenize_words_with_eos, "binary")
    total, vocab_size = words.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    score = F.log10(
        (F.col("count") + smoothing) / (total + smoothing * (vocab_size + 1))
    )
    known = (F.col("count") > 0).cast("double")
    return TokenValues(
        words.select("token", "uses", score.alias("base_score"), known.alias("known")),
        _tokenize_words_with_eos,
    )


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = DEPTH,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score every text, with A-Z lowercased, using models fitted on all rows where ``training`` is true.

    Returns one row per input row: ``doc_id``, ``training``, the context-tree ``score`` (log10 probability of the
    text and its end-of-text marker) and the code length in ``bits_per_byte``, counting the marker as one byte. The
    baseline splits on whitespace and counts the marker as a token; it adds ``n_tokens``, ``n_known`` (tokens seen
    in training) and ``base_score``.

    A null or empty text consists of the marker alone. Duplicate rows are each counted. With no training rows, every
    byte costs 8 bits. ``broadcast_bytes`` limits how much of each model is broadcast and does not affect the result.
    """
    texts = docs.select(
        "doc_id",
        F.expr("string(text) AS text"),
        training.eqNullSafe(True).alias("training"),
    )
    words = word_scores(texts)
    words = words._replace(table=words.table.withColumn("tokens", F.lit(1.0)))
    texts_with_size = texts.selectExpr(
        "*", "coalesce(octet_length(text), 0) + 1 AS coded_bytes"
    )
    return with_token_sums(
        texts_with_size,
        words,
        byte_code_lengths(texts, depth),
        broadcast_bytes=broadcast_bytes,
    ).selectExpr(
        "doc_id",
        "training",
        "bigint(tokens) AS n_tokens",
        "bigint(known) AS n_known",
        "base_score",
        f"bits * {-math.log10(2)}D AS score",
        "bits / coded_bytes AS bits_per_byte",
    )
