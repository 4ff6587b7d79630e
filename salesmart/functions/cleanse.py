"""Column expressions that turn locale-formatted source text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none needs a Python UDF.  Bad text becomes NULL; callers that must
review it use the matching ``*_is_bad`` predicates (see the fact quarantine).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.rules import DRAWING_CODE_PATTERN

# Unicode space separators (category Zs), which include the no-break space.
SPACE_SEPARATORS = r"\p{Zs}"
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# day, month and year split by any single non-digit; anything after the year that
# starts with a non-digit (a time of day) is ignored.
DATE_TEXT = r"^([0-9]{1,2})[^0-9]([0-9]{1,2})[^0-9]([0-9]{4})([^0-9].*)?\z"
MONTH_TEXT = r"^([0-9]{1,2})[^0-9]([0-9]{4})\z"
# Unicode white space: ASCII controls, next-line and every separator (Z*).
WHITE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Delete every Unicode space separator, e.g. digit grouping by no-break spaces."""
    return F.regexp_replace(_col(c), SPACE_SEPARATORS, "")


def is_blank(c) -> Column:
    """True for text that is empty once space separators are deleted."""
    return strip_spaces(c) == ""


def is_white(c) -> Column:
    """True for text made only of (Unicode) white space, the empty string included."""
    return _col(c).rlike("^" + WHITE + "*\\z")


def trim_white(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), "^" + WHITE + "+|" + WHITE + "+\\z", "")


def clean_integer(c) -> Column:
    """'1 200' (any space separators) to 1200; blank, junk or out-of-range text to NULL."""
    s = strip_spaces(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def parse_decimal_text(c) -> Column:
    """Text with a decimal comma or point to a wide decimal, NULL when not a number."""
    s = F.translate(strip_spaces(c), ",", ".")
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(DecimalType(38, 18)))


def clean_decimal(c, precision: int = 11, scale: int = 3) -> Column:
    """Locale decimal text rounded half up to ``scale``; NULL when junk or beyond the type."""
    wide = parse_decimal_text(c)
    return F.round(wide, scale).try_cast(DecimalType(precision, scale))


def clean_date(c) -> Column:
    """Day-month-year text with any single separator and an optional trailing time.

    '01.03.2023', '01:03:2023' and '1.03.2023 0:00:00' all give 2023-03-01; blank
    or impossible dates give NULL.
    """
    c = _col(c)
    # one rewrite to year-month-day; the date cast accepts one- or two-digit parts
    iso = F.regexp_replace(c, DATE_TEXT, "$3-$2-$1")
    return F.when(c.rlike(DATE_TEXT), iso.try_cast("date"))


def clean_month(c) -> Column:
    """'03.2022' or '3.2022' to the first day of that month; NULL otherwise."""
    c = _col(c)
    iso = F.regexp_replace(c, MONTH_TEXT, "$2-$1-01")
    return F.when(c.rlike(MONTH_TEXT), iso.try_cast("date"))


def integer_is_bad(c) -> Column:
    """Text present and not blank that still does not clean to an integer."""
    return _col(c).isNotNull() & ~is_blank(c) & clean_integer(c).isNull()


def decimal_is_bad(c, precision: int = 11, scale: int = 3) -> Column:
    return _col(c).isNotNull() & ~is_blank(c) & clean_decimal(c, precision, scale).isNull()


def date_is_bad(c) -> Column:
    return _col(c).isNotNull() & ~is_blank(c) & clean_date(c).isNull()


def fold_leading_homoglyphs(c, letters: str = "АС") -> Column:
    """Turn a leading Cyrillic А (U+0410) or С (U+0421) into its Latin twin.

    Only the first character changes; ``letters`` selects which of the two fold.
    """
    latin = {"А": "A", "С": "C"}
    out = _col(c)
    for cyr in letters:
        out = F.regexp_replace(out, "^" + cyr, latin[cyr])
    return out


def extract_drawing_code(c, pattern: str = DRAWING_CODE_PATTERN) -> Column:
    """Leading drawing code of a kit description, NULL without one."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, "(" + pattern + ")", 1))


def strip_prefix(c, pattern: str) -> Column:
    """Remove a leading pattern, e.g. a drawing code plus one space, or '260-'."""
    return F.regexp_replace(_col(c), pattern, "")


def replace_literal(c, old: str, new: str) -> Column:
    return F.replace(_col(c), F.lit(old), F.lit(new))


def normalize_name(c) -> Column:
    """Upper-cased with U+0020 spaces removed, for comparing spellings."""
    return F.upper(F.replace(_col(c), F.lit(" "), F.lit("")))


def title_case(c) -> Column:
    """Upper-case the first letter and each letter after a space or hyphen, lower the rest.

    'ШРИ-ЛАНКА ' gives 'Шри-Ланка '; nothing is trimmed.  ``initcap`` alone only
    starts words after spaces, so each hyphen-separated part is capitalised.
    """
    parts = F.split(F.lower(_col(c)), "-", -1)
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "-")


def code_key(c) -> Column:
    """Product-code form of a drawing: every '-00' shortened to '-'."""
    return replace_literal(c, "-00", "-")
