"""Strict text-to-type conversions used by every silver table.

Raw sources arrive as text. A value converts only when it has exactly the
expected shape; anything else becomes NULL instead of failing the job, so a few
malformed rows never stop a refresh. All functions return built-in Column
expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one timestamp layout the sources use.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Plain decimal text: optional minus, digits, optional dot and digits. \z anchors
# at the very end, so a trailing line break does not slip through.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

# Exact type for money and other decimals read from text. Sums of this type
# are exact and independent of row order.
EXACT_DECIMAL = "decimal(38,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Timestamp when the text is exactly ``fmt`` with a real date, else NULL.

    The parsed value must format back to the very same text, which rejects
    outer spaces, single-digit fields, fractions, other separators and
    impossible dates with one rule for any layout.
    """
    text = _col(c)
    if fmt == TIMESTAMP_FORMAT:
        # Checked without a time zone: a local time that a clock change skipped is still a real date.
        plain = text.try_cast("timestamp_ntz")
        exact = (plain.cast("string") == text) & (F.length(text) == len("2018-01-31 00:00:00"))
        return F.when(exact, plain.cast("timestamp"))
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    return F.when(F.date_format(parsed, fmt) == text, parsed)


def parse_first_timestamp(c: Column | str, formats: tuple[str, ...]) -> Column:
    """Timestamp from the first layout in ``formats`` that fits exactly."""
    return F.coalesce(*[parse_timestamp(c, fmt) for fmt in formats])


def parse_decimal(c: Column | str) -> Column:
    """Exact decimal from plain decimal text, else NULL."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(EXACT_DECIMAL))


def parse_double(c: Column | str) -> Column:
    """Double from plain decimal text (correctly rounded, any number of places), else NULL."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Integer from plain decimal text truncated toward zero; NULL if it does not fit."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("int"))


def is_valid_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    return parse_timestamp(c, fmt).isNotNull()


def is_plain_number(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_NUMBER)


def month_of(ts: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def conform_columns(df, spec: dict[str, tuple[str, str]]):
    """Select, rename and type columns in one projection.

    ``spec`` maps each output name to (source column, type), the type being
    'string', 'int', 'double', 'decimal' or 'timestamp'; conversions are the
    strict ones above, so anything malformed becomes NULL.
    """
    convert = {
        "string": _col,
        "int": parse_int,
        "double": parse_double,
        "decimal": parse_decimal,
        "timestamp": parse_timestamp,
    }
    return df.select(*[convert[kind](source).alias(name) for name, (source, kind) in spec.items()])
