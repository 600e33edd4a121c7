"""Holiday code normalisation and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import HOLIDAY_CODES, NO_HOLIDAY_SPELLINGS

# White space stripped from both ends of a code: ASCII controls tab to carriage
# return, the information separators, space, next line, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITE_SPACE_CLASS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def normalize_holiday_code(raw: Column) -> Column:
    """Stripped code; '0', '0.0', 'nan' and null all become '0'. Never null."""
    stripped = strip_white_space(raw)
    return (
        F.when(raw.isNull(), F.lit("0"))
        .when(stripped.isin(*NO_HOLIDAY_SPELLINGS), F.lit("0"))
        .otherwise(stripped)
    )


def is_holiday(code: Column) -> Column:
    """A normalised code other than '0' is a holiday, unknown codes included."""
    return code != F.lit("0")


def encode_holiday(code: Column) -> Column:
    """'0', 'a', 'b', 'c' give 0 to 3; any other code gives 0."""
    mapping = F.create_map(*[x for k, v in HOLIDAY_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code), F.lit(0)).cast("int")
