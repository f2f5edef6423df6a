"""Text column expressions: field splitting, white space and number checks.

All of these are built-in Spark expressions without lambda functions, so they compile into
whole-stage generated code and run once per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from values and ignored in blank lines: ASCII white space,
# the information separators U+001C-U+001F, NEL, no-break space and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS) + "]"

_DIGITS = r"^[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the string is empty or holds only white space."""
    return strip_ws(col) == ""


def is_unsigned_id(col: Column) -> Column:
    """True when the stripped string is decimal digits whose value fits a signed 64-bit integer."""
    s = strip_ws(col)
    return F.regexp_like(s, F.lit(_DIGITS)) & s.try_cast("bigint").isNotNull()


def is_plain_decimal(col: Column) -> Column:
    """True for an optional sign, digits and an optional fraction, after stripping white space."""
    s = strip_ws(col)
    return F.regexp_like(s, F.lit(_PLAIN_DECIMAL)) & s.try_cast("double").isNotNull()


def spaces_for_whitespace(col: Column) -> Column:
    """Every white-space character replaced by a plain space (a character map, no regex)."""
    return F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))


# What a list may not hold, white space already mapped to spaces: another character, two ids with
# only spaces between them, an empty item, a leading comma, or spaces around nothing. A search for
# a fault needs no memory of the list, so it takes lists of any length.
_ID_LIST_FAULT = r"[^0-9, ]|[0-9] +[0-9]|, *,|^ *,|, +$|^ +$"


def id_list_is_well_formed(spaced: Column) -> Column:
    """True for '' or a comma-separated id list (white space mapped to spaces beforehand).

    Ids may have spaces around them, and one comma may end the list.
    """
    return ~F.regexp_like(spaced, F.lit(_ID_LIST_FAULT))


def id_list_values(spaced: Column) -> Column:
    """The ids of a well-formed list as array<bigint>, with NULL where an id overflows 64 bits."""
    compact = F.regexp_replace(F.translate(spaced, " ", ""), ",$", "")
    return F.when(compact == "", F.array().cast("array<bigint>")).otherwise(
        F.split(compact, ",").try_cast("array<bigint>")
    )


def ids_fit(spaced: Column, ids: Column) -> Column:
    """False when an id of the list overflowed; only lists with a 19-digit run are checked."""
    return ~F.regexp_like(spaced, F.lit("[0-9]{19}")) | F.element_at(F.sort_array(ids), 1).isNotNull()


def drop_trailing_delimiters(col: Column, delimiter: str) -> Column:
    """Remove what a Java String.split would turn into trailing empty fields.

    For a two-character delimiter like '::', trailing empty fields appear exactly when the line
    ends in a run of delimiter characters of even length that starts after a non-delimiter
    character (or at the start); that whole run is removed.
    """
    if len(delimiter) != 2 or delimiter[0] != delimiter[1]:
        raise ValueError("only doubled one-character delimiters such as '::' are supported")
    c = _regex_literal(delimiter[0])
    pattern = f"(?<!{c})({c}{c})+$"
    return F.when(col.endswith(delimiter), F.regexp_replace(col, pattern, "")).otherwise(col)


def split_fields(col: Column, delimiter: str) -> Column:
    """Split on a literal doubled delimiter such as '::' and drop trailing empty fields.

    A line of nothing but delimiters gives [''] rather than [], which no caller distinguishes:
    both have fewer fields than any record needs.
    """
    return F.split(drop_trailing_delimiters(col, delimiter), _regex_literal(delimiter), -1)


def _regex_literal(s: str) -> str:
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}" else c for c in s)


def rows_where(df, condition: Column, columns):
    """The rows of ``df`` meeting ``condition``, with ``columns``, selected by a generator.

    A Filter on a column computed by an expensive projection (a parsed line, say) is pushed
    below that projection with the whole expression inlined, so the work is done twice. A
    generator over a one-element array that is NULL when the condition fails keeps only the
    wanted rows without giving the optimizer a predicate to push down.
    """
    names = [c if isinstance(c, str) else c._jc.toString() for c in columns]
    packed = F.struct(*[F.col(n) for n in names])
    return df.select(F.inline(F.when(condition, F.array(packed))))
