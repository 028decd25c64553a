"""Column expressions: JSON access, sentinel-aware numbers, safe ratios, dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values the vendor uses for a missing number.
SENTINELS = ("None", "-", ".", "")

STRING_MAP = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_map(c: Column | str) -> Column:
    """Parse a flat JSON object into ``map<string,string>``.

    Keys may hold dots and spaces or start with a digit; a missing key reads
    as NULL and nested values stay JSON text.  Malformed text gives NULL.
    """
    return F.from_json(_col(c), STRING_MAP)


def sentinel_numeric(c: Column | str, dtype: str = "double", strict: bool = True) -> Column:
    """Vendor number: the four sentinels and NULL become NULL, the rest is cast.

    With ``strict`` any other non-numeric text raises (the ANSI cast);
    otherwise it becomes NULL.
    """
    c = _col(c)
    kept = F.when(~c.isin(*SENTINELS), c)
    return kept.cast(dtype) if strict else kept.try_cast(dtype)


def blank_numeric(c: Column | str, dtype: str = "double") -> Column:
    """Number where only the empty string means missing."""
    return F.nullif(_col(c), F.lit("")).cast(dtype)


def relative_change(a: Column | str, b: Column | str) -> Column:
    """``a / b - 1``, NULL when either side is NULL or ``b`` is zero."""
    return F.try_divide(_col(a), _col(b)) - F.lit(1.0)


def log_ratio(a: Column | str, b: Column | str) -> Column:
    """``ln(a / b)``, NULL when the ratio is undefined or not positive."""
    ratio = F.try_divide(_col(a), _col(b))
    return F.when(ratio > 0, F.ln(ratio))


def parse_date(c: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text to a date."""
    return F.to_date(_col(c), "yyyy-MM-dd")


def parse_compact_timestamp(c: Column | str) -> Column:
    """Compact ``20240105T143000`` UTC text to a timestamp; empty gives NULL."""
    return F.try_to_timestamp(F.nullif(_col(c), F.lit("")), F.lit("yyyyMMdd'T'HHmmss"))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(_col(c))


def period_start(c: Column | str, unit: str) -> Column:
    """First day of the week (Monday), month or year containing a date."""
    return F.trunc(_col(c), unit)


def iso_weekday(c: Column | str) -> Column:
    """ISO day of week: Monday 1 .. Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c)).cast("int")


def date_name(c: Column | str, pattern: str) -> Column:
    """English day (``EEEE``) or month (``MMMM``) name right-padded to 9."""
    return F.rpad(F.date_format(_col(c), pattern), 9, " ")


def is_month_end(c: Column | str) -> Column:
    """Whether a date is the last day of its month."""
    c = _col(c)
    return c == F.last_day(c)


def row_key(*cols: Column | str) -> Column:
    """Key values as text joined with ``|`` (NULL parts are skipped)."""
    return F.concat_ws("|", *[_col(c).cast("string") for c in cols])


def normalize_symbols(df: DataFrame, column: str = "symbols", out: str = "symbol") -> DataFrame:
    """Split a comma list of symbols into rows: trimmed, upper-cased, no blanks."""
    parts = df.select(F.explode(F.split(F.col(column), ",")).alias("raw"))
    cleaned = parts.select(F.upper(F.trim("raw")).alias(out))
    return cleaned.where(F.col(out) != "")
