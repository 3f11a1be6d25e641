"""Test CSV ingestion. All corrupt records are synthetic."""

import gzip
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from orderloom import schemas
from orderloom.errors import BadRecordError
from orderloom.sources import csv_escapes, csv_files, namespace
from orderloom.sources.csv_loads import (
    SALES_LOAD,
    UNKNOWN_HEADER,
    load_multiline_sales,
    load_raw_sales,
    load_returns,
    load_sales,
)
from orderloom.sources.csv_records import (
    BAD_ENCODING,
    BROKEN_QUOTING,
    SALES_LAYOUT,
    WRONG_FIELD_COUNT,
)
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    make_csv_text,
    csv_record,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    watched_writes,
    write_files,
    written_frames,
)

ISO_DATES = {"order_date": "2015-01-05", "ship_date": "2015-01-09"}

VALID_FIELD_CASES = [
    ("product_name", '"x ""y"", z"', 'x "y", z'),
    ("product_name", '""""', '"'),
    ("product_name", " padded ", " padded "),
    ("product_name", "back\\slash\\", "back\\slash\\"),
    ("product_name", "\U0001f33f" * 255, "\U0001f33f" * 255),
    ("city", "a\uffffb", "a\uffffb"),
    ("city", '"\uffff"', "\uffff"),
    ("order_priority", "High\uffff", "High\uffff"),
    ("product_name", "", None),
    ("product_name", '""', None),
    ("product_name", "\\N", None),
    ("product_name", '"\\N"', None),
    ("order_priority", "High\r", "High\r"),
    ("order_priority", '"High"\r', "High\r"),
    ("order_priority", "\r", "\r"),
    ("order_priority", "", None),
    ("order_date", "2/29/2012", date(2012, 2, 29)),
    ("order_date", '"12/01/2015"', date(2015, 12, 1)),
    ("order_date", "\\N", None),
    ("quantity", "+007", 7),
    ("quantity", "-2147483648", -(2**31)),
    ("unit_price", "1.005", Decimal("1.01")),
    ("unit_price", "-1.005", Decimal("-1.01")),
    ("unit_price", "99999999.994" + "9" * 50, Decimal("99999999.99")),
]
INVALID_VALUE_CASES = [
    ("product_name", "x" * 256),
    ("product_name", '"' + 'x""' * 5000 + '"'),
    ("order_priority", "x" * 50 + "\r"),
    *(
        ("order_date", text)
        for text in (
            "2/29/2015",
            "13/1/2015",
            "1/5/15",
            "1/5/0000",
            "2015-01-05",
            "1/5/2015 ",
        )
    ),
    *(("quantity", text) for text in ("2147483648", "1.0", " 1", "-", "٣")),
    *(
        ("unit_price", text)
        for text in ("1e3", ".5", "5.", "NaN", '"1,000"', "99999999.995")
    ),
    ("discount_perc", "1000"),
]
MALFORMED_CSV_CASES = [
    ("city", '"cut off', BROKEN_QUOTING),
    ("city", 'in"side', BROKEN_QUOTING),
    ("city", '"closed"early', BROKEN_QUOTING),
    ("city", "two,fields", WRONG_FIELD_COUNT),
]


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def test_records_are_parsed_or_quarantined_with_reason(spark, inbox, target):
    rejected_cases = [
        (column, text, f"unfit value in {column}")
        for column, text in INVALID_VALUE_CASES
    ] + MALFORMED_CSV_CASES
    records = [
        csv_record(row_id, **{column: text})
        for row_id, (column, text, _) in enumerate(VALID_FIELD_CASES + rejected_cases)
    ]
    loaded = load_sales(
        spark, write_files(inbox, {"sales.csv": make_csv_text(*records, "")}), target
    )

    staged = loaded.read("staged_sales").orderBy("row_id").collect()
    assert [
        row[column] for row, (column, *_) in zip(staged, VALID_FIELD_CASES, strict=True)
    ] == [v for *_, v in VALID_FIELD_CASES]
    quarantined = loaded.read("staged_sales_quarantine").orderBy("line_no").collect()
    assert [row.reason for row in quarantined] == [
        *(reason for *_, reason in rejected_cases),
        WRONG_FIELD_COUNT,
    ]
    assert [row.line_text for row in quarantined] == [
        *records[len(VALID_FIELD_CASES) :],
        "",
    ]


def test_random_text_round_trips_through_csv_quoting(spark, inbox, target):
    rng = random.Random(3)
    names = [
        "".join(rng.choices(" \",\\#\t\r'aé", k=rng.randint(1, 6))) for _ in range(2000)
    ]
    quoted_names = [
        '"' + name.replace('"', '""') + '"' if {'"', ","} & set(name) else name
        for name in names
    ]
    records = [
        csv_record(row_id, product_name=text, order_priority=text)
        for row_id, text in enumerate(quoted_names)
    ]
    staged = load_sales(
        spark, write_files(inbox, {"sales.csv": make_csv_text(*records)}), target
    ).read("staged_sales")
    assert staged.orderBy("row_id").select(
        "product_name", "order_priority"
    ).collect() == [(n, n) for n in names]


def test_spark_csv_export_round_trips(spark, sample_dir, inbox, target):
    sales = read_table(spark, sample_dir, "staged_sales").replace("", None)
    sales = sales.filter(
        "order_priority IS NULL OR NOT contains(order_priority, '\\n')"
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sales.repartition(3).write.csv(
        f"{inbox}/export.csv",
        header=True,
        escape='"',
        dateFormat="M/d/yyyy",
        **no_trim_options,
    )
    staged = load_sales(spark, str(inbox), target).read("staged_sales")
    assert collect_sorted_rows(staged, *schemas.SALES.names) == collect_sorted_rows(
        sales
    )
    assert staged.select("file_name").distinct().count() == 3


def test_only_first_line_of_each_file_is_treated_as_header(spark, inbox, target):
    contents = {
        "headless.csv": f"{csv_record(1)}\n{csv_record(1)}",
        "blank_first.csv": f"\n{csv_record(2)}\n",
        "twice.csv": make_csv_text(csv_record(3)) + make_csv_text(),
        "packed.csv.gz": gzip.compress(make_csv_text(csv_record(4)).encode()),
        "latin.csv": make_csv_text(csv_record(5, city="São Paulo")).encode("latin-1"),
        "empty.csv": "",
    }
    loaded = load_sales(spark, write_files(inbox, contents), target)
    assert collect_sorted_rows(loaded.read("staged_sales"), "row_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    quarantine = loaded.read("staged_sales_quarantine")
    assert collect_sorted_rows(quarantine, "file_name", "line_no") == [
        ("latin.csv", 2),
        ("twice.csv", 3),
    ]
    assert (BAD_ENCODING,) in collect_sorted_rows(quarantine, "reason")


def test_line_numbers_are_continuous_across_file_splits(spark, inbox, target):
    text = make_csv_text(*(csv_record(line_no) for line_no in range(2, 400)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "7000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        loaded = load_sales(
            spark, write_files(inbox, {"a.csv": text, "b.csv": text + "bad"}), target
        )
    staged = SALES_LOAD.numbered_records(loaded)
    assert staged.count() == staged.filter("row_id = line_no").count() == 2 * 398
    assert collect_sorted_rows(
        loaded.read("staged_sales_quarantine"), "file_name", "line_no"
    ) == [("b.csv", 400)]


def test_accepted_records_are_written_once_and_never_shuffled(
    spark, inbox, target, monkeypatch, without_broadcast
):
    for name in ("first.csv", "second.csv"):
        with written_frames(monkeypatch) as frames:
            loaded = load_sales(
                spark,
                write_files(inbox, {name: make_csv_text(csv_record(1), "bad")}),
                target,
            )
        [records_frame] = [frame for frame in frames if "order_id" in frame.columns]
        assert "Exchange" not in records_frame.plan
        assert [path.rpartition("/")[2] for path in records_frame.input_files] == [name]
    assert collect_sorted_rows(loaded.read("staged_sales"), "file_name") == [
        ("first.csv",),
        ("second.csv",),
    ]
    assert not [
        folder for folder in loaded.unused_folders() if "/staged_sales/" in folder
    ]


def test_new_files_exceeding_scan_limit_are_loaded_in_multiple_scans(
    spark, inbox, target, monkeypatch
):
    monkeypatch.setattr(csv_files, "FILES_PER_SCAN", 1)
    monkeypatch.setattr(namespace, "MAX_FOLDERS", 4)
    load_sales(
        spark, write_files(inbox, {"0.csv": make_csv_text(csv_record(0))}), target
    )
    input_dir = write_files(
        inbox,
        {f"{row_id}.csv": make_csv_text(csv_record(row_id)) for row_id in range(1, 5)},
    )
    loaded = load_sales(spark, input_dir, target)
    assert collect_sorted_rows(
        SALES_LOAD.numbered_records(loaded), "row_id", "line_no"
    ) == [(row_id, 2) for row_id in range(5)]
    assert len(loaded.folders("staged_sales")) == 4


def test_custom_layout_overrides_date_format(spark, inbox, target):
    day_first_layout = replace(SALES_LAYOUT, date_format="d/M/yyyy")
    loaded = load_sales(
        spark,
        write_files(inbox, {"sales.csv": make_csv_text(csv_record(1))}),
        target,
        layout=day_first_layout,
    )
    assert collect_sorted_rows(loaded.read("staged_sales"), "order_date") == [
        (date(2015, 5, 1),)
    ]


def test_strict_load_fails_and_publishes_nothing(spark, inbox, target):
    input_dir = write_files(
        inbox,
        {"sales.csv": make_csv_text(csv_record(1), csv_record(2, quantity="two"))},
    )
    with pytest.raises(BadRecordError, match="line 3: unfit value in quantity"):
        load_sales(spark, input_dir, target, strict=True)
    assert not list(Namespace(spark, target))


def test_reruns_and_restarts_load_each_file_exactly_once(
    spark, inbox, target, monkeypatch
):
    input_dir = write_files(
        inbox, {"a+b [1] 100%.csv": make_csv_text(csv_record(1), csv_record(1), "bad")}
    )
    load_sales(spark, input_dir, target)
    write_files(inbox, {"later/a+b [1] 100%.csv": make_csv_text(csv_record(2), "bad")})
    with watched_writes(monkeypatch, stop_at="staged_sales_files"), pytest.raises(
        SimulatedCrash
    ):
        load_sales(spark, input_dir, target)
    load_sales(spark, input_dir, target)
    loaded = load_sales(spark, input_dir, target)

    assert collect_sorted_rows(loaded.read("staged_sales"), "row_id") == [
        (1,),
        (1,),
        (2,),
    ]
    assert (
        collect_sorted_rows(loaded.read("staged_sales_quarantine"), "file_name")
        == [("a+b [1] 100%.csv",)] * 2
    )
    assert collect_sorted_rows(
        loaded.read("staged_sales_files"), "accepted_records", "rejected_records"
    ) == [(1, 1), (2, 1)]


def test_empty_directory_produces_empty_tables(spark, inbox, target):
    inbox.mkdir()
    assert load_sales(spark, str(inbox), target).read("staged_sales").count() == 0


def test_raw_load_rejects_file_with_bad_record_until_corrected(spark, inbox, target):
    first, second, third = (csv_record(row_id, **ISO_DATES) for row_id in (1, 2, 3))
    unpadded_date_record = csv_record(3, order_date="2015-1-5", ship_date="")
    contents = {
        "good.csv": make_csv_text(first),
        "bad.csv": make_csv_text(second, unpadded_date_record),
        "part-1.csv": make_csv_text(first),
        "part-2.csv": make_csv_text("bad"),
    }
    loaded = load_raw_sales(spark, write_files(inbox, contents), target)
    assert collect_sorted_rows(loaded.read("raw_sales"), "row_id") == [(1,), (1,)]
    assert dict(
        collect_sorted_rows(loaded.read("raw_sales_files"), "file_name", "refusal")
    ) == {
        "good.csv": None,
        "part-1.csv": None,
        "bad.csv": "line 3: unfit value in order_date",
        "part-2.csv": f"line 2: {WRONG_FIELD_COUNT}",
    }

    loaded = load_raw_sales(
        spark, write_files(inbox, {"bad.csv": make_csv_text(second, third)}), target
    )
    assert collect_sorted_rows(loaded.read("raw_sales"), "row_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        loaded.read("raw_sales_files").filter("refusal IS NOT NULL"), "file_name"
    ) == [("part-2.csv",)]


def test_returns_columns_are_mapped_by_file_header(spark, inbox, target):
    contents = {
        "flag_first.csv": '﻿Returned,Order ID\r\nYes,O1\r\n"yes ","O2"\r\n"",\\N\r\nYes\r\nElevenchars,O3\r\n',
        "id_first.csv": '"ORDER_ID","returned"\nO1,Yes\nElevenchars,\nO4,Yes,dented\n',
        "unknown.csv": "Flag,Ticket\nYes,O5\n",
        "same_twice.csv": "returned,returned\nYes,O6\n",
        "wider.csv": "returned,order_id,note\nYes,O7\n",
    }
    load_returns(spark, write_files(inbox, contents), target)
    loaded = load_returns(spark, str(inbox), target)

    expected = [
        ("Yes", "O1"),
        ("Yes", "O1"),
        ("yes ", "O2"),
        (None, "Elevenchars"),
        (None, "\\N"),
    ]
    assert (
        collect_sorted_rows(loaded.read("order_returns"), "returned", "order_id")
        == expected
    )
    quarantined = collect_sorted_rows(
        loaded.read("order_returns_quarantine"), "line_text"
    )
    assert quarantined == [("Elevenchars,O3",), ("O4,Yes,dented",), ("Yes",)]
    rejected_files = collect_sorted_rows(
        loaded.read("order_returns_files").filter("refusal IS NOT NULL"),
        "file_name",
        "refusal",
    )
    assert rejected_files == [
        (name, UNKNOWN_HEADER)
        for name in ("same_twice.csv", "unknown.csv", "wider.csv")
    ]


def test_bad_record_in_large_file_has_correct_line_number(spark, inbox, target):
    text = "Returned,Order ID\n" + "Yes,O￿1\n" * 120_000 + "bad\n"
    loaded = load_returns(spark, write_files(inbox, {"part-7.csv": text}), target)
    assert collect_sorted_rows(
        loaded.read("order_returns_quarantine"), "file_name", "line_no"
    ) == [("part-7.csv", 120_002)]
    assert collect_sorted_rows(
        loaded.read("order_returns").groupBy("order_id").count()
    ) == [("O￿1", 120_000)]


def test_parses_multiline_records_with_escapes_across_blocks(
    spark, inbox, target, monkeypatch
):
    monkeypatch.setattr(csv_escapes, "BLOCK_LINES", 3)
    raw_to_parsed_names = {
        '"a\n\n\n\n""b"",\n\\\\"': 'a\n\n\n\n"b",\n\\',
        r"\0\b\n\r\t\Z\q\,\"\\n": '\0\b\n\r\t\x1aq,"\\n',
        "broken\\\nline": "broken\nline",
        r'"\""': '"',
        r"\\N": r"\N",
        r"\N": None,
        "": "",
        '""': "",
    }
    records = [
        csv_record(row_id, product_name=name, quantity="")
        for row_id, name in enumerate(raw_to_parsed_names)
    ]
    contents = {
        "a.csv": make_csv_text('"unclosed', *["x"] * 2000),
        "b.csv": make_csv_text(*records, "too,few"),
    }
    loaded = load_multiline_sales(spark, write_files(inbox, contents), target)
    assert collect_sorted_rows(
        loaded.read("staged_sales"), "row_id", "product_name"
    ) == list(enumerate(raw_to_parsed_names.values()))
    expected_reasons = [("a.csv", BROKEN_QUOTING)] * 2 + [("b.csv", WRONG_FIELD_COUNT)]
    assert (
        collect_sorted_rows(
            loaded.read("staged_sales_quarantine"), "file_name", "reason"
        )
        == expected_reasons
    )


def test_only_multiline_records_are_shuffled(spark, inbox):
    text = make_csv_text(
        *map(csv_record, range(1000)), csv_record(1000, product_name='"two\nlines"')
    )
    (lines,) = csv_files.scan_new_files(
        spark, write_files(inbox, {"a.csv": text}), None
    )
    records = csv_escapes.assemble_records(lines, SALES_LAYOUT)
    assert records.count() == 1002
    assert 0 < count_shuffled_rows(records) <= 4


def test_assembles_records_across_partition_and_arrow_batch_boundaries(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(csv_escapes, "BLOCK_LINES", 4)
    sample_records = [
        "plain",
        "",
        '"a\n\nb"',
        "a\\\nb\\\n",
        'a\\"b',
        '"a\n","\n""b"',
        "a\\\\",
        '"' + "long\n" * 30 + '"',
    ]
    contents, expected = {}, []
    for seed, last_record in enumerate(['"unclosed', "continued\\", "plain"]):
        records = [*random.Random(seed).choices(sample_records, k=40), last_record]
        contents[f"{seed}.csv"], line_no = "\n".join(records), 1
        for record in records:
            expected.append((f"{seed}.csv", line_no, record))
            line_no += 1 + record.count("\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "23"}):
        (lines,) = csv_files.scan_new_files(spark, write_files(inbox, contents), None)
        checkpointed_lines = lines.coalesce(2).localCheckpoint()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = csv_files.with_file_names(
            csv_escapes.assemble_records(checkpointed_lines, SALES_LAYOUT)
        )
    assert (
        sorted(collect_sorted_rows(actual, "file_name", "line_no", "line_text"))
        == expected
    )


def test_multiline_load_quarantines_invalid_utf8(spark, inbox, target):
    csv_bytes = (
        make_csv_text(csv_record(1), csv_record(2, city="?"))
        .encode()
        .replace(b"?", b"\xff")
    )
    loaded = load_multiline_sales(
        spark, write_files(inbox, {"a.csv": csv_bytes}), target
    )
    assert collect_sorted_rows(loaded.read("staged_sales"), "row_id") == [(1,)]
    assert collect_sorted_rows(
        loaded.read("staged_sales_quarantine"), "line_no", "reason"
    ) == [(3, BAD_ENCODING)]
