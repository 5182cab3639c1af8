"""The cleaning rules as DuckDB SQL text, for stating query results independently of Spark.

Each function returns an SQL expression over the given column expression. They mirror the
Column expressions of ``scarcity.functions.text``; DuckDB's regular expressions have no
Unicode property classes or look-ahead, so the same rules are spelled out differently.
"""

from __future__ import annotations

from scarcity import labels

# Python's str.strip() white space: the Unicode White_Space characters plus U+001C-U+001F.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# Cased letters: upper, lower and title case letters, plus the ordinal indicators
# ª and º, which are lowercase letters without a case mapping.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}ªº"


def q(text: str) -> str:
    """An SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(expr: str) -> str:
    """Title case per run of cased letters; a run starting with 'ß' starts with 'Ss'."""
    run = ("CASE WHEN NOT regexp_matches(t, '^[" + _CASED + "]') THEN t "
           "WHEN t[1] = 'ß' THEN 'Ss' || lower(t[2:]) ELSE upper(t[1]) || lower(t[2:]) END")
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, "
            f"'[{_CASED}]+|[^{_CASED}]+'), lambda t: {run}), '')")


def clean_name(expr: str) -> str:
    return title(strip(expr))


def clean_status(expr: str) -> str:
    """Strip, then relabel each 'Resolved' not followed by ' Shortage'."""
    s = strip(expr)
    guard = "chr(1)"
    return (f"replace(replace(replace({s}, {q(labels.RESOLVED)}, {guard}), "
            f"{q(labels.OLD_RESOLVED)}, {q(labels.RESOLVED)}), {guard}, {q(labels.RESOLVED)})")


def parse_date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def file_date(expr: str) -> str:
    return f"CAST(try_strptime(regexp_extract({expr}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d') AS DATE)"


def is_blank(expr: str) -> str:
    return f"({expr} IS NULL OR {strip(expr)} = '')"


def iso(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d')"


def message(alert_type: str, name: str, day: str) -> str:
    new_tail = labels.NEW_SHORTAGE_MESSAGE.split("%s")[1]
    res_tail = labels.RESOLVED_MESSAGE.split("%s")[1]
    return (f"CASE WHEN {alert_type} = {q(labels.NEW_SHORTAGE)} THEN {name} || {q(new_tail)} || {iso(day)} "
            f"WHEN {alert_type} = {q(labels.SHORTAGE_RESOLVED)} THEN {name} || {q(res_tail)} || {iso(day)} END")


ACTIVE = q(labels.ACTIVE)
RESOLVED = q(labels.RESOLVED)
OLD_RESOLVED = q(labels.OLD_RESOLVED)
NEW = q(labels.NEW_SHORTAGE)
SOLVED = q(labels.SHORTAGE_RESOLVED)
LATEST = "(SELECT max(date_scraped) FROM medical_products)"
