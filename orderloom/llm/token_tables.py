"""Count the tokens in a corpus and sum per-token values for each text.

A token table grows with the corpus, and token frequencies are heavily skewed. The most frequent tokens, up to a
fixed byte budget, are therefore broadcast and looked up map-side. The remaining tokens go through a join, which is
then free of hot keys. The texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import build_struct_lists
from orderloom.llm.tables import write_to_scratch
from orderloom.llm.texts import chunk_batches, apply_text_udf
from orderloom.operators.joins import lookup_join

BROADCAST_BYTES = 4 << 20

# Maps texts to a flat array of tokens and the row index of each token, in ascending row order.
Tokenizer = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


class TokenValues(NamedTuple):
    """A materialized ``table`` of each ``token`` that ``tokenize`` yields, its ``uses``, and double value columns."""

    table: DataFrame
    tokenize: Tokenizer

    def names(self) -> list[str]:
        """Return the names of the value columns to sum."""
        return [name for name in self.table.columns if name not in ("token", "uses")]


def count_tokens(texts: DataFrame, tokenize: Tokenizer, token_type: str) -> DataFrame:
    """Count each ``token`` in ``text``, over all rows (``uses``) and over the ``training`` rows (``count``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens, row_indices = tokenize(chunk["text"])
            encoded = tokens.dictionary_encode()
            token_ids = encoded.indices.to_numpy()
            vocab_size = len(encoded.dictionary)
            training_ids = token_ids[
                chunk["training"].to_numpy(zero_copy_only=False)[row_indices]
            ]
            counts = [
                np.bincount(token_ids, minlength=vocab_size),
                np.bincount(training_ids, minlength=vocab_size),
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["token", "uses", "count"]
            )

    partial_counts = texts.select("text", "training").mapInArrow(
        count_partition, f"token {token_type}, uses long, count long"
    )
    return write_to_scratch(
        partial_counts.groupBy("token").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def _collect_most_frequent_tokens(values: TokenValues, max_bytes: int) -> pa.Table:
    """Collect the tokens and values of the highest log-scale frequency buckets that together fit in ``max_bytes``."""
    token_bytes = (
        F.length("token")
        if dict(values.table.dtypes)["token"] == "binary"
        else F.lit(8)
    )
    bucket = F.floor(8 * F.log2("uses"))
    bucket_sizes = sorted(
        values.table.groupBy(bucket)
        .agg(F.sum(token_bytes + 8 * len(values.names())))
        .collect()
    )[::-1]
    num_buckets = np.searchsorted(
        np.cumsum([size for _, size in bucket_sizes]), max_bytes, "right"
    )
    return (
        values.table.filter(
            bucket.isin([bucket_id for bucket_id, _ in bucket_sizes[:num_buckets]])
        )
        .drop("uses")
        .toArrow()
    )


def _partial_sums(values: TokenValues, broadcast_bytes: int) -> Column:
    """Return a struct of each value's sum over a text's broadcast tokens, with the unmatched tokens in ``rest``."""
    tokenize, names = values.tokenize, values.names()
    broadcast_tokens = values.table.sparkSession.sparkContext.broadcast(
        _collect_most_frequent_tokens(values, broadcast_bytes)
    )

    def sum_broadcast_values(texts: pa.Array) -> pa.Array:
        tokens, row_indices = tokenize(texts)
        lookup_table = broadcast_tokens.value
        lookup_indices = (
            pc.index_in(tokens, lookup_table["token"]).fill_null(-1).to_numpy()
        )
        sums = [
            np.bincount(
                row_indices,
                np.append(lookup_table[name], 0.0)[lookup_indices],
                len(texts),
            )
            for name in names
        ]

        unmatched = np.flatnonzero(lookup_indices < 0)
        encoded = tokens.take(unmatched).dictionary_encode()
        pairs, counts = np.unique(
            row_indices[unmatched] << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        rest = build_struct_lists(
            pairs >> 32,
            len(texts),
            token=encoded.dictionary.take(pairs & 0xFFFFFFFF),
            times=counts,
        )
        return pa.StructArray.from_arrays([*sums, rest], [*names, "rest"])

    rest_field = (
        f"rest array<struct<token: {dict(values.table.dtypes)['token']}, times: long>>"
    )
    return apply_text_udf(
        sum_broadcast_values,
        ", ".join([*(f"{name} double" for name in names), rest_field]),
        "text",
    )


def with_token_sums(
    texts: DataFrame, *tables: TokenValues, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with each value column of the tables, summed over the text's tokens."""
    passthrough_columns = [name for name in texts.columns if name != "text"]
    tables_by_alias = {f"part_{index}": values for index, values in enumerate(tables)}
    sum_columns = [
        _partial_sums(values, broadcast_bytes).alias(alias)
        for alias, values in tables_by_alias.items()
    ]
    partial_sums = write_to_scratch(
        texts.select(
            *passthrough_columns,
            *sum_columns,
            F.monotonically_increasing_id().alias("row"),
        )
    )

    joined, total_exprs = partial_sums, []
    for alias, values in tables_by_alias.items():
        rest = lookup_join(
            partial_sums.select("row", F.inline(f"{alias}.rest")), values.table, "token"
        )
        rest = rest.groupBy("row").agg(
            *(F.expr(f"sum(times * {name}) AS {name}") for name in values.names())
        )
        joined = joined.join(rest, "row", "left")
        total_exprs += [
            f"{alias}.{name} + coalesce({name}, 0) AS {name}" for name in values.names()
        ]
    return joined.selectExpr(*passthrough_columns, *total_exprs)
