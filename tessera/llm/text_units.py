"""Cut texts into units that a tokenizer treats independently, and remember each unit's tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: White space in runs, at an edge, or the mark that the fast path uses.
_NOT_PLAIN = re.compile(r"\s\s|^\s|\s\Z|\0")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def spaced_units(text: str) -> list[str]:
    """Cut before every single space that stands between two other characters.

    Word tokenizers glue such a space to the word after it, and no match reaches across it, so the
    tokens of a text are the tokens of its units one after another. Joined, the units give the text.
    Where all white space is single, line breaks are units too: they are matches of their own.
    """
    if _NOT_PLAIN.search(text):
        return _CUT.split(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


class UnitMemo(dict):
    """What ``compute`` returns for each unit seen in a task; emptied when it holds ``limit`` units.

    Frequent words are computed once, and the memory of a task stays bounded on any corpus. Units
    longer than ``longest`` characters are computed each time rather than kept.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 600_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, unit: str):
        value = self.compute(unit)
        if len(unit) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = value
        return value

    def of(self, units: Iterable[str]) -> Iterable:
        return map(self.__getitem__, units)


class TokenMemo(UnitMemo):
    """Packed token ids of units. A word and the comma or full stop after it are looked up apart."""

    def __missing__(self, unit: str) -> bytes:
        if unit[-1:] in (".", ",") and unit[1:-1].isalpha() and (unit[0] == " " or unit[0].isalpha()):
            return self[unit[:-1]] + self[unit[-1]]
        return super().__missing__(unit)
