"""Text rules: line splitting, Unicode-aware stripping and label normalisation.

Java regular expressions treat ``\\s`` and ``\\d`` as ASCII unless ``(?U)`` is given, and their
whitespace class lacks the four information separators U+001C..U+001F that count as
whitespace in reports decoded to Unicode text. The classes below add them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode whitespace character (White_Space plus the information separators).
WS = r"[\s\x1c-\x1f]"

# Line boundaries: CRLF, LF, CR, vertical tab, form feed, file/group/record separators,
# next line, line separator and paragraph separator.
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

STRIP = rf"(?U)\A{WS}+|{WS}+\z"

# The same whitespace as a character set, for trimming without a regular expression:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, Ogham space mark, en quad through hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = "".join(chr(c) for c in (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def squeeze_ws(col: Column) -> Column:
    """Collapse each run of Unicode whitespace to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col, rf"(?U){WS}+", " "))


def label_key(col: Column) -> Column:
    """Loose label form: whitespace runs to one space, ends stripped, lower-cased."""
    return F.lower(squeeze_ws(col))


def value_key(col: Column) -> Column:
    """Loose value form: ordinary spaces removed, then Unicode whitespace stripped from the ends."""
    return strip_ws(F.replace(col, F.lit(" "), F.lit("")))


def split_lines(text: Column) -> Column:
    """Array of the non-blank, stripped lines of ``text`` in order (null text gives null)."""
    stripped = F.transform(F.split(text, LINE_BREAK, -1), strip_ws)
    return F.filter(stripped, lambda line: line != F.lit(""))


# The same keys in DuckDB SQL, used by the statements that test the Spark plans. RE2 spells
# out Unicode whitespace (its \s is ASCII-only).
WS_RE2 = ("[\\t\\n\\x{0b}\\x{0c}\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
          "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def label_key_sql(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace({col}, '{WS_RE2}+', ' ', 'g'), '^ | $', '', 'g'))"


def value_key_sql(col: str) -> str:
    return f"regexp_replace(replace({col}, ' ', ''), '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"
