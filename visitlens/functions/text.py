"""Column expressions for cleaning text: trimming, number parsing and name rules.

All of them are native Spark expressions (regular expressions, translate, replace),
so they run inside whole-stage code generation without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.config import FEE_NAME_REPLACEMENTS

# Unicode-aware white space: Java's (?U) makes \s match every Unicode space character.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner runs stay as they are."""
    c = _c(col)
    # Text that starts and ends with a visible ASCII character needs no trimming, which
    # spares the regular expression on almost every value.
    visible = F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(visible, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def parse_count(col: Column | str) -> Column:
    """Parse a count text such as ``" 1,234 "``.

    The text is trimmed and its commas removed; if one or more ASCII digits remain it is
    that integer, otherwise (null, empty, ``N/A``, ``-``, any other text) null.
    """
    # Text that starts and ends with a digit is a number or none at all; anything else (edge white
    # space, signs, words) goes through trim and pattern match.
    plain = F.replace(_c(col), F.lit(","), F.lit(""))
    digit = lambda c: F.ascii(c).between(48, 57)
    digits = F.translate(trim_ws(col), ",", "")
    return F.when(digit(plain) & digit(F.substring(plain, -1, 1)), plain.try_cast("bigint")).when(
        digits.rlike("^[0-9]+$"), digits.try_cast("bigint")
    )


def is_rejected_count(col: Column | str) -> Column:
    """True for a present count text that is not one or more digits; null cells are not rejected."""
    return ~F.translate(trim_ws(col), ",", "").rlike("^[0-9]+$") & _c(col).isNotNull()


def parse_fee(col: Column | str) -> Column:
    """Parse a listed fee such as ``"$15 "`` into DECIMAL(10,2); empty or bad text is null."""
    cleaned = trim_ws(F.translate(trim_ws(col), "$,#", ""))
    return F.when(cleaned != "", cleaned.try_cast("decimal(10,2)"))


def parse_report_number(col: Column | str) -> Column:
    """Parse a report figure such as ``"$1,234"`` (dollar sign and commas removed) to double."""
    return trim_ws(F.translate(_c(col), "$,", "")).try_cast("double")


def clean_report_name(col: Column | str) -> Column:
    """Apply the ordered report-name rules.

    1. every parenthesised part with the white space around it becomes one space;
    2. a trailing footnote (one to four letters A-C / a-c, optionally comma-separated) is
       removed, which may also strip real final letters of a type abbreviation;
    3. trailing runs of ``*`` or ``!`` with surrounding white space are removed;
    4. ``&`` gets a space after it and before it where white space is missing;
    5. the result is trimmed.
    """
    s = F.regexp_replace(_c(col), r"(?U)\s*\([^)]*\)\s*", " ")
    s = F.regexp_replace(s, r"(?U)\s*[A-Ca-c](?:,?[A-Ca-c]){0,3}$", "")
    s = F.regexp_replace(s, r"(?U)\s*[*!]+\s*$", "")
    s = F.regexp_replace(s, r"(?U)&(?!\s)", "& ")
    s = F.regexp_replace(s, r"(?U)(?<!\s)&", " &")
    return trim_ws(s)


def clean_latest_report_name(col: Column | str) -> Column:
    """Apply the ordered name rules of the latest report.

    1. a trailing footnote goes: white space, one letter A-D or a-d, then further letters A-D after commas;
    2. every parenthesised part with the white space around it becomes one space, and the result is trimmed;
    3. ``&`` gets a space after it and before it where white space is missing, also at the ends.
    """
    s = F.regexp_replace(_c(col), r"(?U)\s+[A-Da-d](?:,[A-D])*\z", "")
    s = trim_ws(F.regexp_replace(s, r"(?U)\s*\([^)]*\)\s*", " "))
    return F.regexp_replace(F.regexp_replace(s, r"(?U)&(?!\s)", "& "), r"(?U)(?<!\s)&", " &")


def replace_in_order(col: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements one after another (all occurrences)."""
    out = _c(col)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def short_fee_name(col: Column | str, pairs: Iterable[tuple[str, str]] = FEE_NAME_REPLACEMENTS) -> Column:
    """Rewrite a long fee-listing name into the short form used by the count files."""
    return trim_ws(replace_in_order(col, pairs))


def unit_long_name(name: Column | str, unit_type: Column | str) -> Column:
    """Long form of a unit name: trailing words without a lower-case letter dropped, type appended."""
    stem = F.regexp_replace(_c(name), r"(?U)(\s+[^\s\p{Ll}]+)+$", "")
    return F.concat_ws(" ", stem, _c(unit_type))


def token_sort(col: Column | str) -> Column:
    """Split on white space, sort the tokens by code point and join them with one space."""
    tokens = F.split(trim_ws(col), r"(?U)\s+")
    return F.array_join(F.array_sort(F.filter(tokens, lambda t: t != "")), " ")
