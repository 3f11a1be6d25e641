"""Parse CSV lines into typed, validated records using only native Spark expressions.

Spark's CSV reader alone is too permissive for a load: it skips blank lines, repairs malformed quoting and accepts
``1e3`` as a price. It is therefore used only to split well-formed lines, and each value is validated against its type.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    VarcharType,
)

from orderloom import schemas

# Matches a quoted field from its opening quote to its closing quote. Embedded quotes must be doubled.
_QUOTED_FIELD = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"(?![^,])'
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?\d++(?:\.\d++)?"

# Spark's parser treats this character as a line separator. A line feed, which no line contains, is its placeholder.
_PARSER_LINE_END = "\uffff"

BAD_ENCODING = "not valid UTF-8"
BROKEN_QUOTING = "broken quoting"
WRONG_FIELD_COUNT = "wrong number of fields"


@dataclass(frozen=True)
class CsvLayout:
    """The schema and date format of a CSV file type. Empty fields and ``null_text`` are parsed as null."""

    schema: StructType
    date_shape: str = r"(?!0000)\d{4}-\d\d-\d\d"
    date_format: str = "yyyy-MM-dd"
    null_text: str = r"\N"


SALES_LAYOUT = CsvLayout(
    schemas.SALES_FILE, date_shape=r"\d\d?/\d\d?/(?!0000)\d{4}", date_format="M/d/yyyy"
)
RAW_SALES_LAYOUT = CsvLayout(schemas.RAW_SALES_FILE)
RETURNS_LAYOUT = CsvLayout(schemas.RETURNS_FILE, null_text="")


def split_fields(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split ``line_text`` into ``fields``, a struct of unquoted strings, or set ``defect`` if the line is malformed.

    Values are not trimmed. A trailing carriage return stays in the last field, even if that field is quoted.
    """
    line = F.col("line_text")
    record = F.when(
        line.endswith('"\r'), F.regexp_replace(line, r'"\r\z', '\r"')
    ).otherwise(line)
    field_count = F.expr(
        "octet_length(unquoted) - octet_length(replace(unquoted, ',')) + 1"
    )
    parse_error = (
        F.when(~F.is_valid_utf8(line), BAD_ENCODING)
        .when(F.col("unquoted").contains('"'), BROKEN_QUOTING)
        .when(field_count != len(layout.schema), WRONG_FIELD_COUNT)
    )
    string_schema = ", ".join(f"{name} string" for name in layout.schema.names)
    options = {
        "escape": '"',
        "nullValue": layout.null_text,
        "emptyValue": layout.null_text,
    }
    parsed = F.from_csv(
        F.replace("record", F.lit(_PARSER_LINE_END), F.lit("\n")),
        string_schema,
        options,
    )
    restored_fields = [
        f"replace(parsed.{name}, '\n', '{_PARSER_LINE_END}') AS {name}"
        for name in layout.schema.names
    ]
    return (
        lines.withColumn("record", record)
        .withColumn("unquoted", F.regexp_replace("record", _QUOTED_FIELD, ""))
        .withColumn("defect", parse_error)
        .withColumn("parsed", F.when(F.isnull("defect"), parsed))
        .withColumn(
            "fields",
            F.when(F.isnull("defect"), F.struct(*map(F.expr, restored_fields))),
        )
        .drop("record", "unquoted", "parsed")
    )


def _cast_field_sql(field: StructField, layout: CsvLayout) -> str:
    """Build a SQL expression that casts a field to its type, yielding null if the value is missing or invalid."""
    raw_value = f"fields.{field.name}"
    data_type = field.dataType
    if isinstance(data_type, VarcharType):
        is_valid = f"length({raw_value}) <= {data_type.length}"
        value = raw_value
    elif isinstance(data_type, DateType):
        is_valid = rf"{raw_value} RLIKE r'\A{layout.date_shape}\z'"
        value = f"try_to_date({raw_value}, '{layout.date_format}')"
    else:
        pattern = _DECIMAL if isinstance(data_type, DecimalType) else _INTEGER
        is_valid = rf"{raw_value} RLIKE r'\A{pattern}\z'"
        value = f"try_cast({raw_value} AS {data_type.simpleString()})"
    return f"if({is_valid}, {value}, NULL) AS {field.name}"


def cast_fields(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast ``fields`` to typed columns, and list those that fail type or length validation in ``unfit_columns``.

    Decimals are rounded half away from zero. Materialize or aggregate the result before filtering it: otherwise
    the optimizer inlines all of the parsing into every predicate.
    """
    column_names = layout.schema.names
    invalid_columns_sql = ", ".join(
        f"if({name} IS NULL AND fields.{name} IS NOT NULL, '{name}', NULL)"
        for name in column_names
    )
    typed_records = records.selectExpr(
        "*", *(_cast_field_sql(field, layout) for field in layout.schema)
    )
    return typed_records.selectExpr(
        "*", f"array_compact(array({invalid_columns_sql})) AS unfit_columns"
    ).drop("fields")


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Combine ``defect`` and ``unfit_columns`` into a rejection ``reason``, which is null for valid records."""
    invalid_reason_sql = "if(size(unfit_columns) > 0, 'unfit value in ' || array_join(unfit_columns, ', '), NULL)"
    return records.selectExpr(
        "*", f"coalesce(defect, {invalid_reason_sql}) AS reason"
    ).drop("defect", "unfit_columns")
