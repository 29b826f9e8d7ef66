"""Text expressions: line-break remnants and the classic single-space split."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Small letters with accents, up to the end of the Latin blocks, and what is left without.
_ACCENTED = {c: d for c in map(chr, range(0x80, 0x1F00)) if (d := unicodedata.normalize("NFD", c)[0]) in "abcdefghijklmnopqrstuvwxyz"}


def trimmed(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def single_spaced(text: Column) -> Column:
    """Each run of white space made one space, and none at the ends."""
    return F.btrim(F.regexp_replace(text, r"(?U)\s+", " "))


def without_accents(text: Column) -> Column:
    """Lower-case text without accents, whether they are composed or not."""
    return F.translate(F.regexp_replace(F.lower(text), r"\p{M}+", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, the remnant of a CR LF line break."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_tokens(line: Column) -> Column:
    """Split a line into tokens at every U+0020 space, as a classic string split does.

    One trailing CR is removed first.  A line without a space is a single token,
    itself (so an empty line gives one empty token).  Otherwise the line is split at
    every space and trailing empty tokens are dropped: ``'a  b'`` gives
    ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``, ``'a  '`` gives ``['a']`` and a
    line of spaces gives no token.  Tabs and no-break spaces do not split.

    Evaluate it in a projection (not directly inside ``explode``) so that Spark
    computes the shared parts once per line.
    """
    text = strip_one_cr(line)
    trimmed = F.rtrim(text, F.lit(" "))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
