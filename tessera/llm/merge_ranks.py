"""Rank-ordered pair merging: the definition, and a quick test of which tokens can stand side by side."""

from __future__ import annotations

from functools import cached_property

from tessera.llm.text_units import UnitMemo

#: A token is a string of bytes or of characters.
Token = bytes | str

#: Above every rank.
_NEVER = 1 << 62


class NumberMemo(UnitMemo):
    """A memo keyed by numbers."""

    def __missing__(self, key: int):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class MergeRanks:
    """A vocabulary in which a lower rank is merged earlier."""

    def __init__(self, ranks: dict[Token, int]):
        self.ranks = ranks

    @cached_property
    def tokens(self) -> dict[int, Token]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _edges(self) -> NumberMemo:
        """Of an entry, the ranks that stand at its two ends while it is merged together.

        Per end, from single byte to whole entry; the last number never comes, so nothing ends
        the whole entry.
        """

        def find(rank: int) -> tuple[list[int], list[int]]:
            token = self.tokens[rank]
            if len(token) == 1:
                return [rank, _NEVER], [rank, _NEVER]
            left, right = self.merge(token, until=2)
            return [*self._edges[left][0][:-1], rank, _NEVER], [*self._edges[right][1][:-1], rank, _NEVER]

        return NumberMemo(find)

    @cached_property
    def adjacent(self) -> NumberMemo:
        """Whether two entries, given as one number, stay apart when their bytes are merged by rank.

        Both grow towards their whole as ranks go up. They are joined across the border if the
        parts that meet there form an entry of lower rank than the next step of either side; at
        equal ranks the merge further left comes first.
        """
        tokens, ranks = self.tokens, self.ranks

        def stay(pair: int) -> bool:
            lefts, rights = self._edges[pair >> 32][1], self._edges[pair & 0xFFFFFFFF][0]
            i = j = 0
            while True:
                joined = ranks.get(tokens[lefts[i]] + tokens[rights[j]], _NEVER)
                left, right = lefts[i + 1], rights[j + 1]
                if joined < left and joined <= right and joined != _NEVER:
                    return False
                if left == right == _NEVER:
                    return True
                if left <= right:
                    i += 1
                else:
                    j += 1

        return NumberMemo(stay)

    def merge(self, data: Token, until: int = 1) -> list[int]:
        """Merge by rank, lowest first, leftmost first, until so many parts are left.

        This is the definition of the encoding; it serves single entries, which are short.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == _NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]
