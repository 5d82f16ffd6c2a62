"""Text column expressions: description normalisation and product category."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A category is the longest leading run of capital letters A to Z of the
# stock code ('GFT5193' -> 'GFT', 'CARD FEE' -> 'CARD').
CATEGORY_PATTERN = "^([A-Z]+)"


def title_case(col: str | Column = "description") -> Column:
    """Trim spaces (U+0020 only) at both ends, then title-case each
    space-separated word: first character upper, the rest lower.

    Case and space variants of one product name ('RED T-LIGHT ',
    'red t-light') become one name ('Red T-light').  Tabs and non-breaking
    spaces are kept, so a name starting with a tab keeps a lower-case word.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.trim(c))


def category(col: str | Column = "stock_code", pattern: str = CATEGORY_PATTERN) -> Column:
    """Leading capitals of the stock code, NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def blank_to_null(col: str | Column) -> Column:
    """'' becomes NULL; every other text is kept as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))
