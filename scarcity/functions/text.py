"""String and date expressions with the exact semantics the cleaned names depend on.

The cleaned product name is the join key of every alert, so the cleaning must behave like
Python's ``str.strip()`` and ``str.title()``: ``F.trim`` only removes spaces and
``F.initcap`` only starts words after a space, which would turn ``Tc-99M`` into ``Tc-99m``
and raise false alerts. Both are rebuilt here from Java regular expressions and Spark's
Unicode-aware case mappings, so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scarcity import labels

# Characters Python's str.strip() removes: the Unicode White_Space property plus the
# information separators U+001C to U+001F.
_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
_VISIBLE = r"[^\p{IsWhite_Space}\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"\A{_WS}+|{_WS}+\z"
# Texts that begin and end with visible ASCII have nothing to strip; one look is cheaper than a replacement.
_STRIPPED = r"(?s)\A[!-~].*+(?<=[!-~])\z"

# Cased letters: the Lowercase, Uppercase and Titlecase properties ('º' is Lowercase).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASED_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"
# ASCII in title case already, as most names are.
_OTHER = r"[ -@\[-`{-~]"
_TITLED = rf"\A{_OTHER}*+(?:[A-Z][a-z]*+(?:{_OTHER}++|\z))*+\z"
# Printable ASCII, and in it the places where a word starts without a space before it.
_PRINTABLE = r"\A[ -~]*+\z"
_INNER_START = r"(?<=[!-@\[-`{-~])(?=[A-Za-z])"
_MARK = "\n "

# The older status label, unless it is already the start of the current one.
_OLD_RESOLVED_PATTERN = rf"{labels.OLD_RESOLVED}(?! Shortage)"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_FILE_DATE = r"(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip()``."""
    col = _col(c)
    return F.when(col.rlike(_STRIPPED), col).otherwise(F.regexp_replace(col, _STRIP_PATTERN, ""))


def remove_ws(c: Column | str) -> Column:
    """Remove all Unicode white space, inner white space included."""
    return F.regexp_replace(_col(c), _WS, "")


def title_case(c: Column | str) -> Column:
    """Python's ``str.title()``: in each run of cased letters the first letter takes its
    title-case mapping and the rest their lower-case mappings; everything else is kept.

    The string is cut into alternating runs of cased and uncased characters, and
    ``initcap`` is applied to each run; a run holds no space, so ``initcap`` treats it as
    one word with full Unicode mappings ('ß' becomes 'Ss').

    Printable ASCII needs no runs, which cost several times as much. It often is in title case
    already; else a mark with a space is set where a word starts inside another, and removed
    after ``initcap``."""
    col = _col(c)
    runs = F.regexp_extract_all(col, F.lit(_CASED_RUNS), 0)
    marked = F.initcap(F.regexp_replace(col, _INNER_START, _MARK))
    return (F.when(col.rlike(_TITLED), col)
             .when(col.rlike(_PRINTABLE), F.replace(marked, F.lit(_MARK), F.lit("")))
             .otherwise(F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")))


def clean_name(c: Column | str) -> Column:
    """Strip, then title-case a product name. Null stays null; blank becomes ''."""
    return title_case(strip_ws(c))


def relabel_status(c: Column | str) -> Column:
    """Replace each case-sensitive older label not followed by ' Shortage' with RESOLVED.

    Unlike a plain substring replacement this is idempotent: a clean RESOLVED stays."""
    return F.regexp_replace(_col(c), _OLD_RESOLVED_PATTERN, labels.RESOLVED)


def clean_status(c: Column | str) -> Column:
    """Strip a status and relabel the older resolved label. Null stays null."""
    return relabel_status(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when a name is null, empty, or only white space."""
    col = _col(c)
    return col.isNull() | ~col.rlike(_VISIBLE)


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-mm-dd`` text; anything else, including ``yyyy/mm/dd`` and impossible
    days, becomes null without raising."""
    col = _col(c)
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def file_date_from_name(c: Column | str) -> Column:
    """The snapshot date written in an archive file name such as
    ``shortages_f12_2025-05-06.csv`` or its `` (1)`` copy."""
    text = F.regexp_extract(_col(c), _FILE_DATE, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def iso_date(c: Column | str) -> Column:
    """A date as ``yyyy-mm-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def alert_message(alert_type: Column | str, name: Column | str, day: Column | str) -> Column:
    """The alert log's message for an alert type; null for any other type."""
    t, n, d = _col(alert_type), _col(name), iso_date(day)
    return (F.when(t == labels.NEW_SHORTAGE, F.format_string(labels.NEW_SHORTAGE_MESSAGE, n, d))
             .when(t == labels.SHORTAGE_RESOLVED, F.format_string(labels.RESOLVED_MESSAGE, n, d)))


def status_class(c: Column | str) -> Column:
    """Display class of a status: active, resolved or other (null included)."""
    col = _col(c)
    return (F.when(col == labels.ACTIVE, labels.CLASS_ACTIVE)
             .when(col == labels.RESOLVED, labels.CLASS_RESOLVED)
             .otherwise(labels.CLASS_OTHER))
