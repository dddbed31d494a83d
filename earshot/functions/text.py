"""Column expressions for IDs, labels and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_DIGITS = 4


def format_padded_id(prefix: str, number: Column) -> Column:
    """Format an ID as a prefix and a number zero-padded to at least four digits: U0001, U9999, U10000."""
    digits = number.cast("string")
    padding = F.repeat(F.lit("0"), ID_DIGITS - F.length(digits))
    return F.concat(F.lit(prefix), padding, digits)


def parse_int(column: str) -> Column:
    """Parse optionally signed digits as a 32-bit integer. Return null on overflow or any other input."""
    text = F.col(column)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def normalize_text(column: str) -> Column:
    """Trim and lowercase text so that values differing only in case or surrounding spaces match."""
    return F.lower(F.trim(column))


def is_blank(column: str) -> Column:
    """Check whether a line is blank as Spark's CSV reader defines it: only spaces and control characters."""
    return F.col(column).rlike(r"^[\x00-\x20]*\z")


def has_label(array_col: str, label_col: str) -> Column:
    """Check whether ``array_col`` contains the value of ``label_col``. Null arrays, elements and labels never match."""
    return F.coalesce(F.array_contains(array_col, F.col(label_col)), F.lit(False))
