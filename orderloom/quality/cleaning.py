"""Clean the order priority, which picks up the line terminator because it is the last CSV field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import lower_case, strip_newlines
from orderloom.sources.namespace import publish_table

CLEANED = "cleaned_sales"


def clean_priority(priority: Column | str = "order_priority") -> Column:
    """Lowercase the priority and strip newlines and surrounding spaces. This is idempotent."""
    return lower_case(strip_newlines(priority))


def publish_cleaned_sales(sales: DataFrame, target: str) -> DataFrame:
    """Publish a copy of the sales lines with a cleaned ``order_priority``; ``loaded_priority`` keeps the raw value."""
    cleaned = sales.withColumns(
        {"order_priority": clean_priority(), "loaded_priority": F.col("order_priority")}
    )
    return publish_table(cleaned, target, CLEANED)
