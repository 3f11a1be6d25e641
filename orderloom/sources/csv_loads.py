"""Incremental, idempotent loads of CSV folders into typed tables.

Alongside its target table, every load maintains ``<table>_quarantine`` for rejected records and ``<table>_files``,
a ledger with one row per file. All three are published atomically, so a rerun or a restart knows exactly which files
are loaded. A rejected file is retried on the next run, in case it has been corrected.

Records are parsed and written in one pass, partitioned by validity, and the valid partition is added to the table
without a rewrite. It is rewritten only if some of its records must be excluded: those from a rejected file, or a
header line that parses as a valid record. Only rejected records are joined to get their line numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.errors import BadRecordError
from orderloom.functions.text import equals_ignore_case
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.csv_escapes import assemble_records, split_escaped_fields
from orderloom.sources.csv_files import (
    BLOCK_KEY,
    compute_block_offsets,
    scan_new_files,
    with_file_names,
    with_line_numbers,
    with_positions,
)
from orderloom.sources.csv_records import (
    RAW_SALES_LAYOUT,
    RETURNS_LAYOUT,
    SALES_LAYOUT,
    CsvLayout,
    cast_fields,
    split_fields,
    with_rejection_reason,
)
from orderloom.sources.namespace import Draft, Namespace, Snapshot

UNKNOWN_HEADER = "the header does not name exactly the columns returned and order_id"

# The source file and position of a loaded record.
LINEAGE_COLUMNS = ["file_name", *BLOCK_KEY, "position"]
LEDGER_COLUMNS = [
    "file_path",
    "file_name",
    "refusal",
    "accepted_records",
    "rejected_records",
    "blocks",
]


def _parse_by_position(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each line as one record, mapping its fields to the layout's columns by position."""
    return with_positions(
        with_rejection_reason(cast_fields(split_fields(lines, layout), layout))
    )


def _parse_multiline(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse records that may span lines and contain backslash escapes. After assembly, each file is one block."""
    records = with_rejection_reason(
        cast_fields(
            split_escaped_fields(assemble_records(lines, layout), layout), layout
        )
    )
    return records.withColumn("block_start", F.expr("0L")).withColumnRenamed(
        "line_no", "position"
    )


def _parse_by_header(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse returns in the column order of each file's header. Lines are materialized because they are read twice."""
    lines = materialize(
        with_positions(
            lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))
        )
    )
    records = split_fields(lines, layout)

    first_field = F.col("fields.returned")
    second_field = F.col("fields.order_id")
    header_text = F.replace(
        F.concat(first_field, F.lit(","), second_field), F.lit(" "), F.lit("_")
    )
    is_swapped = F.when(
        equals_ignore_case(header_text, "returned,order_id"), False
    ).when(equals_ignore_case(header_text, "order_id,returned"), True)
    header_aggs = F.min("position").alias("header"), F.min_by(
        is_swapped, "position"
    ).alias("is_swapped")
    headers = materialize(
        records.filter("block_start = 0").groupBy("file_path").agg(*header_aggs)
    )

    swapped_fields = F.struct(
        second_field.alias("returned"), first_field.alias("order_id")
    )
    aligned_records = lookup_join(
        records, headers, "file_path", profile=lines
    ).withColumn(
        "fields", F.when(F.col("is_swapped"), swapped_fields).otherwise(F.col("fields"))
    )
    header_reason = F.when(F.isnull("is_swapped"), UNKNOWN_HEADER).when(
        F.expr("position = header"), "header"
    )
    validated_records = with_rejection_reason(cast_fields(aligned_records, layout))
    return validated_records.withColumn("reason", F.coalesce(header_reason, "reason"))


@dataclass(frozen=True)
class CsvLoad:
    """Loads one table from CSV files that share a layout.

    ``parse`` converts lines to typed records, each with its ``position`` and any rejection ``reason``. ``refusal``
    is a SQL expression over a rejected line's ``line_no`` and ``reason``: the reason to reject the whole file, or null.
    """

    table: str
    layout: CsvLayout
    parse: Callable[[DataFrame, CsvLayout], DataFrame]
    refusal: str = "string(NULL)"

    @property
    def quarantine(self) -> str:
        """The name of the table of rejected records."""
        return f"{self.table}_quarantine"

    @property
    def ledger(self) -> str:
        """The name of the table that tracks loaded and rejected files."""
        return f"{self.table}_files"

    def loaded_files(self, snapshot: Snapshot) -> DataFrame:
        """Return the ``file_path`` of every successfully loaded file."""
        return snapshot.read(self.ledger).filter("refusal IS NULL").select("file_path")

    def numbered_records(self, snapshot: Snapshot) -> DataFrame:
        """Return the loaded records, each with its ``line_no`` in the source file."""
        blocks = snapshot.read(self.ledger).select("file_path", F.inline("blocks"))
        return with_line_numbers(snapshot.read(self.table), materialize(blocks))

    def write_folder(self, draft: Draft, folder: str, strict: bool = False) -> None:
        """Load the files under ``folder`` into the draft, skipping those that are already loaded."""
        loaded_paths = self.loaded_files(draft) if self.ledger in draft else None
        for lines in scan_new_files(draft.spark, folder, loaded_paths):
            self.write_lines(draft, lines, strict)

    def write_lines(self, draft: Draft, lines: DataFrame, strict: bool = False) -> None:
        """Route the lines of complete files to the table or its quarantine, and record the files in the ledger.

        Files that are already loaded are skipped. With ``strict``, the first rejected record raises ``BadRecordError``.
        """
        columns = [*self.layout.schema.names, *LINEAGE_COLUMNS]
        validation_exprs = [
            "reason",
            "nvl2(reason, line_text, NULL) AS line_text",
            "reason IS NULL AS is_fit",
        ]
        records = with_file_names(self.parse(lines, self.layout)).selectExpr(
            *columns, *validation_exprs
        )
        staging_folder = draft.store(self.table, records, "is_fit")
        staged = draft.spark.read.schema(records.schema).parquet(
            files.escape_glob(staging_folder)
        )

        block_aggs = [
            "count_if(is_fit) AS fit",
            "count_if(NOT is_fit) AS unfit",
            "min_by(is_fit, position) AS starts_fit",
        ]
        blocks = materialize(compute_block_offsets(staged, *map(F.expr, block_aggs)))
        invalid_records = with_line_numbers(
            staged.filter("NOT is_fit").select(*LINEAGE_COLUMNS, "line_text", "reason"),
            blocks,
        )
        rejected_records = invalid_records.filter("line_no > 1")
        if strict and (
            bad_record := rejected_records.orderBy("file_path", "line_no").first()
        ):
            raise BadRecordError(
                f"{bad_record.file_path}, line {bad_record.line_no}: {bad_record.reason}"
            )

        outcomes = materialize(self._file_outcomes(draft, blocks, invalid_records))
        valid_records = staged.filter("is_fit").select(columns)
        run_concurrently(
            draft.spark,
            partial(
                self._write_table,
                draft,
                valid_records,
                f"{staging_folder}/is_fit=true",
                outcomes,
            ),
            partial(self._write_quarantine, draft, rejected_records, outcomes),
            partial(self._write_ledger, draft, outcomes),
        )

    def _file_outcomes(
        self, snapshot: Snapshot, blocks: DataFrame, invalid_records: DataFrame
    ) -> DataFrame:
        """Return per file: ledger entry, ``header`` position, valid line count (``fit``), ``is_new``, ``is_taken``."""
        file_stats = blocks.groupBy("file_path").agg(
            F.sum("fit").alias("fit"),
            F.sum("unfit").alias("unfit"),
            F.min_by("first", "block_start").alias("header"),
            F.min_by("starts_fit", "block_start").alias("header_fits"),
            F.sort_array(F.collect_list(F.struct("block_start", "shift"))).alias(
                "blocks"
            ),
        )
        file_errors = invalid_records.selectExpr(
            "file_path", "line_no", f"{self.refusal} AS refusal"
        ).filter("refusal IS NOT NULL")
        rejected_files = file_errors.groupBy("file_path").agg(
            F.min_by("refusal", "line_no").alias("refusal")
        )
        loaded_paths = (
            self.loaded_files(snapshot)
            if self.ledger in snapshot
            else blocks.select("file_path").limit(0)
        )
        return (
            with_file_names(file_stats)
            .join(rejected_files, "file_path", "left")
            .join(loaded_paths.withColumn("is_new", F.lit(False)), "file_path", "left")
            .fillna(True, ["is_new"])
            .selectExpr(
                "*",
                "is_new AND refusal IS NULL AS is_taken",
                "if(is_taken, fit - int(header_fits), 0) AS accepted_records",
                "if(is_taken, unfit - int(NOT header_fits), 0) AS rejected_records",
            )
        )

    def _write_table(
        self, draft: Draft, valid_records: DataFrame, folder: str, outcomes: DataFrame
    ) -> None:
        accepted_count, valid_count = outcomes.agg(
            F.sum("accepted_records"), F.sum("fit")
        ).first()
        if accepted_count and accepted_count == valid_count:
            draft.append_folder(self.table, folder, valid_records)
        # Skip empty appends to an existing table, so that downstream results are not invalidated.
        elif accepted_count or self.table not in draft:
            affected_files = materialize(
                outcomes.filter("accepted_records < fit").select(
                    "file_path", "is_taken", "header"
                )
            )
            accepted_records = lookup_join(
                valid_records, affected_files, "file_path", "left"
            ).filter("header IS NULL OR is_taken AND position != header")
            draft.append(self.table, accepted_records.select(valid_records.columns))

    def _write_quarantine(
        self, draft: Draft, rejected_records: DataFrame, outcomes: DataFrame
    ) -> None:
        affected_files = outcomes.filter("rejected_records > 0").select("file_path")
        if self.quarantine not in draft or not affected_files.isEmpty():
            quarantined_records = lookup_join(
                rejected_records, affected_files, "file_path", "left_semi"
            )
            draft.append(
                self.quarantine,
                quarantined_records.select(
                    "file_name", "line_no", "line_text", "reason"
                ),
            )

    def _write_ledger(self, draft: Draft, outcomes: DataFrame) -> None:
        entries = outcomes.filter("is_new").select(LEDGER_COLUMNS)
        if self.ledger in draft:
            entries = entries.unionByName(
                draft.read(self.ledger).join(entries, "file_path", "left_anti")
            )
        draft.replace(self.ledger, entries)


_REJECT_ON_BAD_RECORD = (
    "if(line_no > 1, format_string('line %d: %s', line_no, reason), NULL)"
)
_REJECT_ON_UNKNOWN_HEADER = (
    f"if(line_no = 1 AND reason = '{UNKNOWN_HEADER}', reason, NULL)"
)

SALES_LOAD = CsvLoad("staged_sales", SALES_LAYOUT, _parse_by_position)
MULTILINE_SALES_LOAD = CsvLoad("staged_sales", SALES_LAYOUT, _parse_multiline)
RAW_SALES_LOAD = CsvLoad(
    "raw_sales", RAW_SALES_LAYOUT, _parse_by_position, _REJECT_ON_BAD_RECORD
)
RETURNS_LOAD = CsvLoad(
    "order_returns", RETURNS_LAYOUT, _parse_by_header, _REJECT_ON_UNKNOWN_HEADER
)


def load_sales(
    spark: SparkSession,
    folder: str,
    target: str,
    strict: bool = False,
    layout: CsvLayout = SALES_LAYOUT,
) -> Namespace:
    """Load sales files into ``staged_sales``. Dates are month/day/year unless another layout is given.

    Invalid records are quarantined. With ``strict``, the first one fails the load and nothing is published.
    """
    return Namespace(spark, target).publish(
        replace(SALES_LOAD, layout=layout).write_folder, folder, strict
    )


def load_multiline_sales(spark: SparkSession, folder: str, target: str) -> Namespace:
    """Load sales files with backslash escapes and embedded newlines into ``staged_sales``."""
    return Namespace(spark, target).publish(MULTILINE_SALES_LOAD.write_folder, folder)


def load_raw_sales(spark: SparkSession, folder: str, target: str) -> Namespace:
    """Load sales files with ISO dates into ``raw_sales``. Any invalid record rejects its whole file."""
    return Namespace(spark, target).publish(RAW_SALES_LOAD.write_folder, folder)


def load_returns(spark: SparkSession, folder: str, target: str) -> Namespace:
    """Load returns files into ``order_returns``, accepting the two columns in either order."""
    return Namespace(spark, target).publish(RETURNS_LOAD.write_folder, folder)
