"""Text cleanup."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space (the White_Space property, plus the ASCII separators
# U+001C-U+001F): tab through carriage return, the four separators, space,
# next line, no-break space, ogham space, the U+2000-U+200A spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_text(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    Plain ``trim`` removes only spaces, so tabs, U+00A0 and U+3000 are
    passed as the set of characters to trim.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE_CHARS))
