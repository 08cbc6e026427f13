"""Snippets for writing the reports' reference SQL (DuckDB dialect).

The reference SQL beside each report states independently what the report
returns; the tests run it on DuckDB over the same tables and compare. These
helpers spell out exact half-up rounding there, since DuckDB divides
decimals as doubles.
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int = 2, num_scale: int = 2, den_scale: int = 0) -> str:
    """SQL for num / den rounded half away from zero, as a double; NULL when den is 0."""
    n = f"CAST(({num}) * {10 ** (den_scale + scale)} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / {10 ** scale}.0 END)")


def pct(part: str, whole: str, scale: int = 2, part_scale: int = 0, whole_scale: int = 0) -> str:
    """SQL for part / whole x 100 rounded half-up, as a double."""
    return half_up(f"({part}) * 100", whole, scale, part_scale, whole_scale)


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,2))"


# Any Unicode white space, as Java's (?U)\s sees it, in RE2 syntax.
_WS = r"[\s\p{Z}\x{85}\x{0B}]"


def strip_edges(expr: str) -> str:
    """SQL removing leading and trailing white space of any kind."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def collapse(expr: str) -> str:
    """SQL turning white space runs into one space and trimming the ends."""
    return f"trim(regexp_replace({expr}, '{_WS}+', ' ', 'g'))"


def title(expr: str) -> str:
    """SQL title case: a letter at the start or after a non-letter upper-cased, other letters lower-cased."""
    return (f"(CASE WHEN ({expr}) IS NOT NULL THEN array_to_string(list_transform("
            f"range(1, length({expr}) + 1), lambda i: CASE WHEN (i = 1 OR NOT regexp_matches("
            f"substring({expr}, i - 1, 1), '\\p{{L}}')) THEN upper(substring({expr}, i, 1)) "
            f"ELSE lower(substring({expr}, i, 1)) END), '') END)")


def standardize(expr: str) -> str:
    return title(collapse(expr))


def canonical(expr: str, domain) -> str:
    """SQL giving the domain's spelling of a value matched ignoring case and surrounding space."""
    cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in domain)
    return f"(CASE lower({strip_edges(expr)}) {cases} END)"
