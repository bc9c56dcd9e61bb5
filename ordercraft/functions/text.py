"""Text normalisation."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's ``str.isspace`` is true (space, tab,
# CR, LF, no-break space, the Unicode space separators, ...).  ``F.trim``
# only removes ASCII spaces, so the full set is passed to ``btrim``.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_lower(col: Column | str) -> Column:
    """Lower-case and strip outer white space; inner text and accents stay."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.lower(c))


def normalize_upper(col: Column | str) -> Column:
    """Upper-case and strip outer white space."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.upper(c))


def _accent_table() -> tuple[str, str]:
    """Characters with accents and their base letters, in the same order; the
    combining marks at the end have no counterpart, so translating drops them."""
    accented, plain, marks = [], [], []
    for c in map(chr, range(0x80, 0x10000)):
        if unicodedata.category(c).startswith("M"):
            marks.append(c)
            continue
        base = "".join(d for d in unicodedata.normalize("NFD", c) if not unicodedata.category(d).startswith("M"))
        if len(base) == 1 and base != c:
            accented.append(c)
            plain.append(base)
    return "".join(accented + marks), "".join(plain)


ACCENTED, PLAIN = _accent_table()


def without_accents(col: Column | str) -> Column:
    """Letters without their accents; combining marks go."""
    return F.translate(F.col(col) if isinstance(col, str) else col, ACCENTED, PLAIN)


def comparison_key(col: Column | str) -> Column:
    """Text reduced to what tells names apart: no accents, and single spaces in
    place of hyphens, apostrophes and everything else but letters and digits."""
    return F.btrim(F.regexp_replace(without_accents(col), r"[^\p{L}\p{Nd}]+", " "))


def duckdb_whitespace_literal() -> str:
    """The same character set as a DuckDB string expression (for reference SQL)."""
    return "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)
