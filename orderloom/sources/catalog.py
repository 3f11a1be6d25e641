"""Spark catalog table of order lines, partitioned by order year so each year can be reloaded independently."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files, schemas
from orderloom.functions.dates import is_ordered_in_years
from orderloom.sources.namespace import require_schema


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class YearlyTable:
    """A catalog table partitioned by ``order_year``, derived from ``order_date``. Null dates use the null partition."""

    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        database: str,
        table: str,
        location: str,
        schema: StructType = schemas.SALES,
    ) -> Self:
        """Create the database at ``location`` and the table if they don't exist. Existing partitions are preserved."""
        name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_string(location)}"
        )
        if not spark.catalog.tableExists(name):
            table_path = f"{location}/{table}"
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}, order_year INT) USING parquet "
                f"PARTITIONED BY (order_year) LOCATION {_quote_string(table_path)}"
            )
            if files.exists(spark, table_path):
                spark.catalog.recoverPartitions(name)
        return cls(spark, name)

    def read(self) -> DataFrame:
        """Read all order lines, including the ``order_year`` partition column."""
        return self.spark.table(self.name)

    def append(self, lines: DataFrame) -> None:
        """Append order lines to their year partitions."""
        self._conforming(lines).withColumn(
            "order_year", F.year("order_date")
        ).write.insertInto(self.name)

    def replace_year(self, lines: DataFrame, year: int) -> None:
        """Overwrite the ``year`` partition with the ``lines`` ordered that year, emptying it if there are none.

        The overwrite is not atomic: a failure leaves the partition incomplete until it is rerun. Other partitions
        are never modified.
        """
        year_lines = self._conforming(lines).filter(is_ordered_in_years(year))
        statement = f"INSERT OVERWRITE {self.name} PARTITION (order_year = {year:d}) SELECT * FROM {{lines}}"
        self.spark.sql(statement, lines=year_lines)

    def _conforming(self, lines: DataFrame) -> DataFrame:
        """Validate the schema and reorder columns, since inserts resolve columns by position and cast implicitly."""
        schema = self.read().drop("order_year").schema
        require_schema(lines, schema, self.name)
        return lines.select(schema.names)
