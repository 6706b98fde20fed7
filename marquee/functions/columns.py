"""Column expressions shared by the table operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spells a base-10 integer, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# The null marker of the catalog dumps: the two characters backslash and N.
NULL_MARKER = "\\N"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker_to_null(c: str | Column) -> Column:
    """NULL where the field is exactly the dump's null marker; other text unchanged."""
    c = col(c)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def integer_of(c: str | Column, dtype: str = "bigint") -> Column:
    """The integer the text spells (white space around it ignored), else NULL.

    Values outside ``dtype`` give NULL rather than an error.
    """
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def exact_decimal_of(c: str | Column, precision: int = 3, scale: int = 1) -> Column:
    """The exact decimal value of the text, NULL unless it fits ``DECIMAL(p, s)``
    without rounding.  Never goes through a binary float."""
    wide = col(c).try_cast("decimal(38,18)")
    narrow = wide.try_cast(f"decimal({precision},{scale})")
    return F.when(narrow == wide, narrow)


def flag_of(c: str | Column) -> Column:
    """A 0/1 style flag: true for the integer 1, false for other integers, NULL otherwise."""
    return integer_of(c) == F.lit(1)


def list_slot(c: str | Column, i: int) -> Column:
    """Element ``i`` (from 0) of a comma list, untrimmed; NULL if the list is NULL or shorter."""
    return F.get(F.split(col(c), ",", -1), i)


def film_key(title: str | Column, startyear: str | Column) -> Column:
    """The user-facing film key ``Title (1999)``; NULL if either part is NULL."""
    return F.concat(col(title), F.lit(" ("), col(startyear).cast("string"), F.lit(")"))


# Added to a rank so that the decimal text of every rank below 9,000,000 has
# seven digits and text order equals numeric order.
CHART_KEY_RANK_OFFSET = 1000000


def chart_key(yr_week: str | Column, rank: str | Column) -> Column:
    """``yr_week`` followed by ``rank + 1000000``: sorts by week, then rank.

    The sum is a decimal, since that of the largest ranks exceeds 64 bits."""
    shifted = col(rank).cast("decimal(20,0)") + F.lit(CHART_KEY_RANK_OFFSET)
    return F.concat(col(yr_week), shifted.cast("string"))


def chart_key_rank(key: str | Column) -> Column:
    """The rank a chart key encodes: its last seven digits minus 1,000,000."""
    digits = F.substring(col(key), -7, 7)
    return integer_of(digits) - F.lit(CHART_KEY_RANK_OFFSET)


def week_key(year: str | Column, week: str | Column) -> Column:
    """Week label ``1999W05``."""
    return F.format_string("%dW%02d", col(year), col(week))


def week_label(yr_week: str | Column) -> Column:
    """Display label ``1999 Week 05`` of a week label ``1999W05``."""
    c = col(yr_week)
    return F.concat(F.substring(c, 1, 4), F.lit(" Week "), F.substring(c, -2, 2))


def rating_tenths(total_score: str | Column, num_votes: str | Column) -> Column:
    """total / votes rounded half up to tenths, in exact arithmetic.

    floor((20 t + v) / (2 v)) as a long; NULL when v is 0 or NULL.
    """
    t = col(total_score).cast("decimal(38,0)")
    v = col(num_votes).cast("decimal(38,0)")
    den = F.nullif(v * 2, F.lit(0).cast("decimal(38,0)"))
    num = t * 20 + v
    # Without its remainder the division is exact; decimals would round it otherwise.
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def rating_text(tenths: str | Column) -> Column:
    """Tenths as text with one decimal: 84 gives '8.4'."""
    n = col(tenths)
    whole = F.floor(n / 10).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("."), F.pmod(n, F.lit(10)).cast("string"))


def average_rating(total_score: str | Column, num_votes: str | Column) -> Column:
    """Mean rating to one decimal place, rounded half up: 167/20 gives '8.4'."""
    return rating_text(rating_tenths(total_score, num_votes))


def thousands(n: str | Column) -> Column:
    """An integer with a comma every three digits: '1,234,567'."""
    return F.format_number(col(n), 0)


def name_list(*names: str | Column) -> Column:
    """The non-NULL names in slot order joined with ', '; NULL when all are NULL."""
    cols = [col(n) for n in names]
    any_present = reduce(lambda a, b: a | b, [c.isNotNull() for c in cols])
    return F.when(any_present, F.concat_ws(", ", *cols))


def total_score(avg_rating: str | Column, num_votes: str | Column) -> Column:
    """Mean times count, exact in decimal, rounded down to a whole score."""
    product = col(avg_rating).cast("decimal(20,1)") * col(num_votes).cast("decimal(20,0)")
    return F.floor(product).cast("bigint")
