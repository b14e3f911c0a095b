"""Column expressions used across the library.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is '$', digits, and optionally '.' with one or two digits.
PRICE_PATTERN = r"^\$[0-9]+(\.[0-9]{1,2})?\z"
# An expiry date is written MM/DD/YY.
EXPIRY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"
# Timestamps in the delivered files are yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A money amount: digits with at most two fraction digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# A plain decimal number, such as a coordinate.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_or(c)), "month")


def is_true(c: str | Column) -> Column:
    """True only for a true flag; NULL counts as false."""
    return F.coalesce(col_or(c), F.lit(False))


def is_false(c: str | Column) -> Column:
    """True only for a false flag; NULL is neither approved nor declined."""
    return F.coalesce(~col_or(c), F.lit(False))


def product_id_list(c: str | Column) -> Column:
    """Distinct product ids of a raw list such as ``'12, 7,12'``.

    Pieces are split on commas and trimmed of spaces; empty pieces are
    dropped. NULL gives an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(col_or(c), F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def price_from_text(c: str | Column) -> Column:
    """``'$161.11'`` as decimal(10,2); any other shape, or overflow, gives NULL."""
    text = col_or(c)
    return F.when(text.rlike(PRICE_PATTERN), F.substring(text, 2, 1 << 20).try_cast("decimal(10,2)"))


def expiry_date(c: str | Column) -> Column:
    """``MM/DD/YY`` text as a date; 70-99 are 19YY and 00-69 are 20YY.

    Anything that is not exactly that shape or not a real calendar date
    gives NULL.
    """
    text = col_or(c)
    yy = F.substring(text, 7, 2).cast("int")
    year = F.when(yy >= 70, yy + 1900).otherwise(yy + 2000)
    iso = F.concat(year.cast("string"), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2))
    return F.when(text.rlike(EXPIRY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def delimited_fields(line: str | Column, sep: str = ",", quote: str = '"') -> Column:
    """Split a delimited line into its raw fields, honouring quotes.

    The separator only counts outside quotes, wherever in a field those
    stand. Quotes stay on the fields; see :func:`unquote_field`. The pattern
    never backtracks, so fields may have any length.
    """
    s, q = _re_escape(sep), _re_escape(quote)
    # Every field is matched together with the separator before it (the line
    # gets one in front), so no match is empty and an empty first field is
    # not lost.
    pattern = f"{s}((?:[^{s}{q}]++|{q}[^{q}]*+(?:{q}|\\z))*+)"
    return F.regexp_extract_all(F.concat(F.lit(sep), col_or(line)), F.lit(pattern), 1)


def unquote_field(field: Column, quote: str = '"') -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty text is NULL."""
    q = _re_escape(quote)
    value = field
    inner = F.regexp_replace(F.regexp_extract(value, f"(?s)^{q}(.*){q}\\z", 1), q + q, quote)
    quoted = value.rlike(f"(?s)^{q}(.*){q}\\z")
    return F.when(quoted, F.when(inner != "", inner)).otherwise(F.when(value != "", value))


def parsed_fields(line: str | Column, sep: str = ",", quote: str = '"') -> Column:
    """Fields of a delimited line, unquoted, with empty fields as NULL."""
    return F.transform(delimited_fields(line, sep, quote), lambda f: unquote_field(f, quote))


def exact_mean(amount: str | Column, factor: Column | None = None) -> Column:
    """Mean of a decimal column (times ``factor``) as a double, not rounded on the way; NULL without values."""
    total = F.sum(amount) if factor is None else F.sum(amount) * factor
    return F.try_divide(total.cast("double"), F.count(amount))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one zone-free time to a later one, with microseconds, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def strip_carriage_return(line: str | Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(col_or(line), "\r\\z", "")


def parses_as_timestamp(text: Column) -> Column:
    return text.rlike(TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parses_as_amount(text: Column) -> Column:
    return text.rlike(AMOUNT_PATTERN) & text.try_cast("decimal(10,2)").isNotNull()


def parses_as_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def parses_as_flag(text: Column) -> Column:
    return text.isin("0", "1")


def _re_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)
