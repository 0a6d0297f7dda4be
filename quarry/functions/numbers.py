"""Number parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, and an optional decimal comma with one or two digits.
DECIMAL_COMMA = r"^-?[0-9]+(,[0-9]{1,2})?$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def parse_decimal_comma(col: Column, precision: int = 18, scale: int = 2,
                        lenient: bool = True) -> Column:
    """Text such as ``1234,56`` as a decimal; thousands separators are not accepted.

    Lenient mode gives null for anything that is not a plain decimal-comma
    number (``1.234,56``, ``n/d``, ``-``, empty text) or too large. Strict mode raises on it.
    """
    text = strip_space(col)
    plain, kind = F.translate(text, ",", "."), f"decimal({precision},{scale})"
    if lenient:
        return F.when(text.rlike(DECIMAL_COMMA), plain.try_cast(kind))
    number = plain.cast(kind)
    return F.when(text.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(
        F.when(text.rlike(DECIMAL_COMMA), number).otherwise(
            F.raise_error(F.concat(F.lit("malformed amount: "), text))
        )
    )


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, in double."""
    return tenths_celsius.cast("double") * 0.18 + 32.0


def fixed_text(col: Column, decimals: int = 2, suffix: str = "") -> Column:
    """A number printed with a fixed count of decimals and an optional suffix."""
    return F.format_string(f"%.{decimals}f{suffix}", col.cast("double"))


def last_number_after_space(line: Column) -> Column:
    """The last run of digits that directly follows a space, as bigint (null if none)."""
    return F.regexp_extract(line, r"(?s)\A.* ([0-9]+)", 1).try_cast("bigint")
