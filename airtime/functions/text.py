"""Text expressions: accent removal, name folding and clean-up.

All of these are plain Spark column expressions (``translate``,
``regexp_replace``, ``lower``) so they run inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Map every precomposed accented Latin letter to its base letter.

    The table is built by rule: a code point in the Latin-1 Supplement, Latin
    Extended-A/B or Latin Extended Additional blocks whose canonical
    decomposition is an ASCII letter followed only by combining marks. That
    covers every Vietnamese vowel with tone and shape marks. D with stroke has
    no decomposition and is added by hand, as Vietnamese text needs it.
    """
    source, target = [], []
    blocks = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for code in blocks:
        char = chr(code)
        parts = unicodedata.normalize("NFD", char)
        base, marks = parts[0], parts[1:]
        if (len(parts) > 1 and base.isascii() and base.isalpha()
                and all(unicodedata.combining(m) for m in marks)):
            source.append(char)
            target.append(base)
    # D with stroke, lower and upper case, read as plain d.
    source += ["đ", "Đ"]
    target += ["d", "D"]
    return "".join(source), "".join(target)


ACCENTED, UNACCENTED = _accent_table()

# Combining diacritical marks after a Latin letter, left over when text arrives decomposed (NFD).
COMBINING_MARKS = r"(?<=\p{IsLatin})[\u0300-\u036f]+"

# Unicode-aware white space for trimming and collapsing runs.
WHITESPACE_RUN = r"(?U)\s+"
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def unaccent(col: Column) -> Column:
    """Remove accents from Latin letters, composed or decomposed; nothing else changes."""
    return F.regexp_replace(F.translate(col, ACCENTED, UNACCENTED), COMBINING_MARKS, "")


def rtrim_spaces(col: Column) -> Column:
    return F.rtrim(col)


def fold_name(col: Column) -> Column:
    """Comparison key for names: case, accents and trailing spaces ignored."""
    return F.lower(F.rtrim(unaccent(col)))


def fold_name_both(col: Column) -> Column:
    """Like ``fold_name`` but leading spaces are ignored as well."""
    return F.lower(F.trim(unaccent(col)))


def fold_code(col: Column) -> Column:
    """Comparison key for codes and flags: case and trailing spaces ignored."""
    return F.lower(F.rtrim(col))


def clean_text(col: Column) -> Column:
    """Trim, collapse inner white-space runs to one space; empty becomes NULL."""
    collapsed = F.regexp_replace(F.regexp_replace(col, EDGE_WHITESPACE, ""), WHITESPACE_RUN, " ")
    return F.when(collapsed != "", collapsed)


def is_blank(col: Column) -> Column:
    """True for NULL or white space only."""
    return col.isNull() | (F.regexp_replace(col, WHITESPACE_RUN, "") == "")


def absolute_url(col: Column, host: str) -> Column:
    """NULL or empty gives NULL; http(s) URLs are kept; other paths get the host."""
    return (F.when(col.isNull() | (col == ""), F.lit(None).cast("string"))
            .when(F.lower(col).startswith("http://") | F.lower(col).startswith("https://"), col)
            .otherwise(F.concat(F.lit(host), col)))


def stable_guid(*cols: Column) -> Column:
    """Deterministic identifier from key columns, safe under task retries."""
    digest = F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                       F.substring(digest, 21, 12))
