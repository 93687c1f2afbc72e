"""Results that a task keeps for the words it met lately, within a bound on memory."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from itertools import filterfalse

# Longer words are rarely met again and are forgotten at once.
_LONGEST_KEPT = 64


class Recent:
    """Two generations of results; ``known`` holds those in use.

    Once the newer generation reaches ``most_bytes``, by ``entry_bytes`` a
    result, it becomes the older one, and what a whole generation did not ask
    for is forgotten. Forgotten words are worked out anew, so the bound costs
    time only.
    """

    def __init__(self, most_bytes: int, entry_bytes: int):
        self.most = most_bytes // entry_bytes
        self.known: dict = {}
        self.older: dict = {}
        self.passing: list = []

    def turn(self) -> None:
        """Call before each slice of rows; results of the slice before may go."""
        for word in self.passing:
            del self.known[word]
        self.passing = []
        if len(self.known) > self.most:
            self.older, self.known = self.known, {}

    def unknown(self, words: Iterable[Hashable]) -> list:
        """The words that have no result yet."""
        new = set(filterfalse(self.known.__contains__, words))
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        return list(new - again)

    def keep(self, word, result) -> None:
        if len(word) > _LONGEST_KEPT and word not in self.known:
            self.passing.append(word)
        self.known[word] = result
