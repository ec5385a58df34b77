"""String column helpers for sector spellings and display labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_sector_suffixes(col: str | Column) -> Column:
    """Delete every '-transportation', then every '-transport' (case-sensitive).

    The order matters: removing '-transport' first would leave 'roadation'.
    """
    once = F.replace(_c(col), F.lit("-transportation"), F.lit(""))
    return F.replace(once, F.lit("-transport"), F.lit(""))


def sentence_case(col: str | Column) -> Column:
    """First character upper case, the rest lower case; the label is one sentence."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def wrap_words(col: str | Column, width: int = 10) -> Column:
    """Greedy word wrap: each line takes as many whole words as fit in ``width``.

    A word longer than ``width`` stands on its own line; the spaces at a break
    are removed and lines are joined by a newline.
    """
    if width < 2:
        raise ValueError("width must be at least 2")
    line = rf"(\S.{{0,{width - 2}}}\S|\S+)(?: +|$)"
    wrapped = F.regexp_replace(_c(col), line, "$1\n")
    return F.regexp_replace(wrapped, r"\n$", "")


_CAMEL_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_NON_ALNUM = re.compile(r"[^A-Za-z0-9]+")


def clean_header_name(raw: str) -> str:
    """snake_case one raw header: split camel case, lower-case, underscores.

    A name starting with a digit gets the prefix 'x'; an empty result is 'x'.
    Uniqueness across a header is handled by :func:`clean_header_names`.
    """
    name = _CAMEL_BREAK.sub(" ", raw)
    name = _NON_ALNUM.sub("_", name.lower()).strip("_")
    if not name:
        return "x"
    if name[0].isdigit():
        name = "x" + name
    return name


def clean_header_names(raw_names: list[str]) -> list[str]:
    """Clean a whole header; repeated names get the next free suffix _2, _3 in column order."""
    out: list[str] = []
    for name in map(clean_header_name, raw_names):
        free, k = name, 1
        while free in out:
            k += 1
            free = f"{name}_{k}"
        out.append(free)
    return out
