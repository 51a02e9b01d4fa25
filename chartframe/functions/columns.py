"""Column references by exact name, whatever characters the name holds, and numbers in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """The name as a quoted identifier (backticks doubled inside)."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A column by its exact name: dots, spaces, slashes and backticks are not parsed."""
    return F.col(quote(name))


def number(text: Column) -> Column:
    """A decimal number written as text; anything else, NaN included, is null."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
