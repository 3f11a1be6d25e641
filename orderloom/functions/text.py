"""Expressions for cleaning, comparing and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_newlines(text: Column | str) -> Column:
    """Remove all carriage returns and line feeds, then trim leading and trailing spaces. Tabs are preserved."""
    return F.trim(F.replace(F.replace(text, F.lit("\r")), F.lit("\n")))


def lower_case(text: Column) -> Column:
    """Convert text to lowercase using Unicode rules, regardless of the executors' locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def equals_ignore_case(text: Column, word: str) -> Column:
    """Test whether the entire text equals the given ASCII word, ignoring case."""
    return text.rlike(rf"(?i)\A\Q{word}\E\z")


def format_money(amount: Column | str) -> Column:
    """Format an amount for reports, e.g. ``-1,234.50``.

    The amount is rounded first because ``format_number`` rounds half to even rather than half away from zero.
    """
    return F.format_number(F.round(amount, 2), 2)


def format_percent(percent: Column) -> Column:
    """Format a decimal percentage for reports, e.g. ``20.00%``."""
    return F.concat(percent.cast("string"), F.lit("%"))
