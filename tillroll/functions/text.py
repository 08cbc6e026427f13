"""Column expressions for cleaning free text and enumerated values.

All of them are built-in Spark expressions, so they run inside the JVM and
keep NULL as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Any Unicode white space, including the no-break space.
_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# Zero-width split points: a letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"

# local@domain.suffix: local of ASCII letters, digits and ._%+-; domain of
# letters, digits and .-; a suffix of two or more letters. \z, unlike $, also
# refuses a trailing line break.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
# Phone numbers in the single accepted layout.
PHONE_PATTERN = r"^\+1-[0-9]{3}-[0-9]{3}-[0-9]{4}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def collapse_spaces(c: ColumnOrName) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _SPACE_RUN, " "))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case other letters.

    Unlike `initcap`, hyphens, slashes, apostrophes and digits start a new
    word: in-store -> In-Store, size/fit -> Size/Fit, men's -> Men'S.
    """
    pieces = F.split(_col(c), _WORD_START)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(capped, ""))


def standardize(c: ColumnOrName, case: str = "title") -> Column:
    """Collapse white space, trim, then apply title, upper or lower case."""
    text = collapse_spaces(c)
    if case == "title":
        return title_case(text)
    if case == "upper":
        return F.upper(text)
    if case == "lower":
        return F.lower(text)
    raise ValueError(f"unknown case {case!r}")


def match_key(c: ColumnOrName) -> Column:
    """The form in which enumerated values are compared: trimmed and lower-cased."""
    return F.lower(strip_edges(c))


def canonical(c: ColumnOrName, domain: Iterable[str],
              aliases: dict[str, str] | None = None) -> Column:
    """The domain's own spelling of a value, ignoring case and surrounding space.

    `aliases` maps further accepted spellings to a domain value. The result is
    NULL when the value is outside the domain.
    """
    key = match_key(c)
    pairs = {v.lower(): v for v in domain}
    for alias, value in (aliases or {}).items():
        pairs[alias.lower()] = value
    # A map lookup trims and lower-cases the value once, not once per domain value.
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair]), key)


def valid_email_or_null(c: ColumnOrName) -> Column:
    return F.when(_col(c).rlike(EMAIL_PATTERN), _col(c))


def valid_phone_or_null(c: ColumnOrName) -> Column:
    return F.when(_col(c).rlike(PHONE_PATTERN), _col(c))


def digits_only(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")
