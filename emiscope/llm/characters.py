"""Replacing kinds of characters that regular expressions have no name for."""

from __future__ import annotations

import re
from collections.abc import Callable

_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def spacing_out(unwanted: Callable[[str], bool]) -> Callable[[str], str]:
    """A function that puts a space in place of every ``unwanted`` character beyond ASCII.

    Patterns find characters up to U+FFFF in one step however many there are; the
    rarer ones after them are asked about one by one.
    """
    basic = re.compile("[{}]".format("".join(re.escape(c) for c in map(chr, range(0x80, 0x10000)) if unwanted(c))))

    def spaced(text: str) -> str:
        if text.isascii():
            return text
        return _BEYOND.sub(lambda m: " " if unwanted(m[0]) else m[0], basic.sub(" ", text))
    return spaced
