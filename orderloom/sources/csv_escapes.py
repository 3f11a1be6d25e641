"""Parse CSV database dumps with backslash escapes and multiline records.

Files are still split into blocks and read in parallel. Record boundaries are detected from each file's running quote
count, which is accumulated within each block during the scan and then across blocks. Only lines that belong to
multiline records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VarcharType

from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize
from orderloom.sources.csv_files import (
    BLOCK_KEY,
    compute_block_offsets,
    with_file_names,
    with_positions,
)
from orderloom.sources.csv_records import (
    BAD_ENCODING,
    BROKEN_QUOTING,
    WRONG_FIELD_COUNT,
    CsvLayout,
)

BLOCK_LINES = 50_000

# Backslash escape sequences for control characters. Any other escaped character is treated as a literal.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

_FIELD_AND_COMMA = r'(?s)\G("(?:[^"\\]++|\\.|"")*+"|(?:[^",\\]++|\\.)*+),'
_ESCAPE_OR_PLAIN = r'(?s)\\.|""|[^"\\]++'


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add the parser state at the start of each line, tracked per partition.

    ``parity`` is the preceding quote count modulo 2, and ``continues`` is true after an escaped newline.
    """

    def add_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parity, continues = [0], [False]
        for batch in batches:
            parity = (
                np.cumsum(np.append(parity[-1], batch["quotes"]), dtype=np.int64) % 2
            )
            continues = np.append(continues[-1], batch["is_continued"])
            batch = batch.append_column("parity", pa.array(parity[:-1]))
            yield batch.append_column("continues", pa.array(continues[:-1]))

    return lines.mapInArrow(
        add_quote_state,
        StructType(
            [*lines.schema, *StructType.fromDDL("parity long, continues boolean")]
        ),
    )


def _with_record_bounds(lines: DataFrame) -> DataFrame:
    """Materialize lines and add ``line_no`` and the record boundary flags ``is_first`` and ``is_last``.

    The input must still be in scan order.
    """
    without_escapes = F.regexp_replace("line_text", r"(?s)\\.", "")
    state_cols = {
        "quotes": F.regexp_count(without_escapes, F.lit('"')),
        "is_continued": without_escapes.endswith("\\"),
    }
    materialized_lines = materialize(
        with_positions(_with_quote_state(lines.withColumns(state_cols)))
    )

    agg_exprs = [
        "sum(quotes) AS quotes",
        "min_by(parity, position) AS parity",
        "max_by(is_continued, position) AS is_continued",
    ]
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    # A task may carry over quote state from unrelated blocks; adding the block's initial parity cancels it out.
    blocks = compute_block_offsets(materialized_lines, *map(F.expr, agg_exprs)).select(
        *BLOCK_KEY,
        "first",
        "shift",
        (F.sum("quotes").over(file_window) - F.col("quotes") + F.col("parity")).alias(
            "carried"
        ),
        F.lag("is_continued", default=False).over(file_window).alias("first_continues"),
    )
    return lookup_join(materialized_lines, materialize(blocks), BLOCK_KEY).selectExpr(
        "file_path",
        "position + shift AS line_no",
        "line_text",
        "(carried + parity) % 2 = 0 AND NOT if(position = first, first_continues, continues) AS is_first",
        "(carried + parity + quotes) % 2 = 0 AND NOT is_continued AS is_last",
    )


def _with_first_line(lines: DataFrame) -> DataFrame:
    """Add ``first_line`` by forward-filling record start line numbers, within each block and then across blocks."""
    lines = lines.withColumn("block", F.expr(f"line_no div {BLOCK_LINES}"))
    latest_start = F.max(F.expr("if(is_first, line_no, NULL)"))
    prior_blocks_window = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_starts = lines.groupBy("file_path", "block").agg(latest_start.alias("start"))
    blocks = materialize(
        record_starts.withColumn("start", F.max("start").over(prior_blocks_window))
    )
    start_in_block = latest_start.over(
        Window.partitionBy("file_path", "block").orderBy("line_no")
    )
    return lookup_join(lines, blocks, ["file_path", "block"]).withColumn(
        "first_line", F.coalesce(start_in_block, "start")
    )


def assemble_records(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Concatenate lines into records, each identified by the ``line_no`` of its first line.

    An unclosed quote extends a record until the next quote. A record with more lines than its field lengths allow
    is split into chunks, and every chunk after the first is flagged ``is_cut``.
    """
    lines = _with_record_bounds(lines)
    is_single_line = F.expr("is_first AND is_last")
    max_lines = 1 + sum(
        field.dataType.length
        for field in layout.schema
        if isinstance(field.dataType, VarcharType)
    )
    chunk_index = F.expr(f"(line_no - first_line) div {max_lines} AS part")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"],
        "\n",
    )
    multiline_records = _with_first_line(lines.filter(~is_single_line)).groupBy(
        "file_path", "first_line", chunk_index
    )
    multiline_records = multiline_records.agg(
        F.min("line_no").alias("line_no"), record_text.alias("line_text")
    )

    columns = ["file_path", "line_no", "line_text"]
    single_line_records = lines.filter(is_single_line).selectExpr(
        *columns, "false AS is_cut"
    )
    return single_line_records.union(
        multiline_records.selectExpr(*columns, "part > 0 AS is_cut")
    )


def _unescape_token(token: Column) -> Column:
    escape_map = F.map_from_arrays(F.lit(list(ESCAPES)), F.lit(list(ESCAPES.values())))
    unescaped = F.coalesce(
        F.try_element_at(escape_map, token.substr(2, 1)), token.substr(2, 1)
    )
    return F.when(token.startswith("\\") | token.startswith('"'), unescaped).otherwise(
        token
    )


def _unescape_field(field: Column) -> Column:
    unquoted = F.when(
        field.startswith('"'), field.substr(F.lit(2), F.length(field) - 2)
    ).otherwise(field)
    unescaped = F.array_join(
        F.transform(
            F.regexp_extract_all(unquoted, F.lit(_ESCAPE_OR_PLAIN), 0), _unescape_token
        ),
        "",
    )
    return F.when(field.contains("\\"), unescaped).otherwise(
        F.replace(unquoted, F.lit('""'), F.lit('"'))
    )


def split_escaped_fields(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse ``assemble_records`` output into a ``fields`` struct of unescaped strings, or set ``defect`` if malformed.

    Empty fields become empty strings in string columns and null in all other columns.
    """
    record = F.col("line_text")
    parse_error = (
        F.when(~F.is_valid_utf8(record), BAD_ENCODING)
        .when(F.col("is_cut") | (F.array_join("raw", ",") != record), BROKEN_QUOTING)
        .when(F.size("raw") != len(layout.schema), WRONG_FIELD_COUNT)
    )
    values = F.transform(
        "raw", lambda field: F.when(field != layout.null_text, _unescape_field(field))
    )
    fields_sql = ", ".join(
        (
            f"texts[{i}] AS {name}"
            if isinstance(data_type, VarcharType)
            else f"nullif(texts[{i}], '') AS {name}"
        )
        for i, (name, data_type) in enumerate(
            (field.name, field.dataType) for field in layout.schema
        )
    )
    return (
        records.withColumn(
            "raw",
            F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)),
        )
        .withColumns({"defect": parse_error, "texts": values})
        .withColumn("fields", F.expr(f"if(defect IS NULL, struct({fields_sql}), NULL)"))
        .drop("raw", "texts", "is_cut")
    )
