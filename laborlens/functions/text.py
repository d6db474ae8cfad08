"""Text expressions: Unicode strip, case folding, keyword tests and integer text.

All functions map Columns to Columns and stay inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Unicode white space plus the
# ASCII file, group, record and unit separators (0x1c-0x1f).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class body (Java and RE2 syntax).
WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Full Unicode case folding: characters that fold into one other, and those that expand into several.
_FOLDS = {c: c.casefold() for c in map(chr, range(0x110000)) if c != c.casefold()}
SINGLE_FOLDS = {c: to for c, to in _FOLDS.items() if len(to) == 1}
EXPANDING_FOLDS = {c: to for c, to in _FOLDS.items() if len(to) > 1}

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip()."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def nonblank(c: Column | str) -> Column:
    """Stripped text, or NULL when the text is NULL or only white space."""
    return F.nullif(ustrip(c), F.lit(""))


def casefold(c: Column | str, letters: str | None = None) -> Column:
    """Full Unicode case folding, as Python's str.casefold().

    All-ASCII text (the common case) is only lower-cased.  With ``letters``, only
    characters that fold into these letters are folded: enough to compare a text
    with texts made of them, and a much smaller expression.
    """
    c = col(c)
    wanted = None if letters is None else set(letters)
    single = {k: to for k, to in SINGLE_FOLDS.items() if wanted is None or to in wanted}
    folded = F.translate(c, "".join(single), "".join(single.values()))
    # Characters that expand into several share few endings: write the ending after them, then fold them to their first letter.
    expanding = {k: to for k, to in EXPANDING_FOLDS.items() if wanted is None or wanted.issuperset(to)}
    if expanding:
        expanded = folded
        for ending in sorted({to[1:] for to in expanding.values()}):
            sources = "".join(k for k, to in expanding.items() if to[1:] == ending)
            expanded = F.regexp_replace(expanded, f"([{sources}])", "$1" + ending)
        expanded = F.translate(expanded, "".join(expanding), "".join(to[0] for to in expanding.values()))
        folded = F.when(c.rlike("[" + "".join(expanding) + "]"), expanded).otherwise(folded)
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(folded)


def _alternation(words: Iterable[str]) -> str:
    return "|".join(re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", w) for w in words)


def _is_ascii(c: Column) -> Column:
    """True when every character is ASCII (as many UTF-8 bytes as characters)."""
    return F.octet_length(c) == F.length(c)


def _substring_test(c: Column, words, test) -> Column:
    lowered = F.lower(c)
    hit = None
    for w in sorted({w.lower() for w in words}):
        t = test(lowered, w)
        hit = t if hit is None else hit | t
    return hit


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text contains any word, ignoring case (also non-ASCII); NULL never matches.

    ASCII text with ASCII words is matched by plain substring tests on the
    lower-cased text; other text goes through a Unicode case-insensitive regular
    expression, which compares characters the way Python's IGNORECASE does.
    """
    words = list(words)
    if not words:
        return F.lit(False)
    c = col(c)
    regex = c.rlike("(?iu)(?:" + _alternation(words) + ")")
    if any(not w.isascii() for w in words):
        return F.coalesce(regex, F.lit(False))
    fast = _substring_test(c, words, lambda s, w: s.contains(w))
    return F.coalesce(F.when(_is_ascii(c), fast).otherwise(regex), F.lit(False))


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the text starts with any prefix, ignoring case; NULL never matches."""
    prefixes = list(prefixes)
    if not prefixes:
        return F.lit(False)
    c = col(c)
    regex = c.rlike("(?iu)^(?:" + _alternation(prefixes) + ")")
    if any(not p.isascii() for p in prefixes):
        return F.coalesce(regex, F.lit(False))
    fast = _substring_test(c, prefixes, lambda s, p: s.startswith(p))
    return F.coalesce(F.when(_is_ascii(c), fast).otherwise(regex), F.lit(False))


def folded_in(c: Column | str, targets: Iterable[str]) -> Column:
    """Stripped, case-folded text equals a case-folded target; NULL never matches."""
    folded = sorted({t.casefold() for t in targets})
    if not folded:
        return F.lit(False)
    return F.coalesce(casefold(ustrip(c), "".join(folded)).isin(folded), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    """Optional surrounding white space, an optional sign and ASCII digits only."""
    return F.coalesce(ustrip(c).rlike(INTEGER_TEXT), F.lit(False))


def integer_value(c: Column | str) -> Column:
    """The integer that integer text stands for, else NULL (never raises)."""
    s = ustrip(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def integer_value_strict(c: Column | str, name: str = "value") -> Column:
    """The integer that integer text stands for; anything else (NULL included) fails the job."""
    s = ustrip(c)
    message = F.concat(F.lit(f"{name} is not integer text: "), F.coalesce(col(c), F.lit("NULL")))
    return F.when(F.coalesce(s.rlike(INTEGER_TEXT), F.lit(False)), s.cast("bigint")).otherwise(
        F.raise_error(message).cast("bigint")
    )


def decimal_value(c: Column | str) -> Column:
    """A stripped decimal number (sign, digits, point, exponent) as a double, else NULL."""
    s = ustrip(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def tags(pairs, element_type: str = "string") -> Column:
    """Array of the values whose condition holds, in order.

    Built by concatenating one-element arrays, which stays inside generated
    code (unlike compacting an array of NULLs with a lambda).
    """
    empty = F.array().cast(f"array<{element_type}>")
    parts = [F.when(cond, F.array(value)).otherwise(empty) for cond, value in pairs]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def upper_state(c: Column | str) -> Column:
    """A state code stripped and upper-cased; blank becomes NULL."""
    return F.upper(nonblank(c))
