"""Token ids of text pieces, worked out once per distinct piece."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np


class _Numbers(dict):
    """Gives each new piece the next number and notes it in ``new``."""

    new: list[str]

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceCodes:
    """Remembers the ids of pieces that were encoded before.

    ``encode`` takes a list of new pieces and returns their ids end to end
    and the number of ids of each.  ``known`` gives the id of special pieces.
    The memory is emptied when it holds ``limit`` pieces or ``limit`` times 16
    characters, so it stays small on any input; this changes the speed only.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        known: dict[str, int] | None = None,
        limit: int = 1_000_000,
    ):
        self._encode, self._known, self._limit = encode, known or {}, limit
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers(zip(self._known, range(len(self._known)), strict=True))
        self._numbers.new = []
        self._chars = 0
        self._ids = np.array(list(self._known.values()), np.uint32)
        self._starts, self._counts = np.arange(len(self._known)), np.ones(len(self._known), np.int64)
        self._used, self._held = len(self._ids), len(self._starts)

    @staticmethod
    def _put(array: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
        if used + len(more) > len(array):
            array = np.concatenate([array[:used], np.zeros(used + 2 * len(more) + 1024, array.dtype)])
        array[used : used + len(more)] = more
        return array

    def ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its pieces.

        New pieces of all the texts are encoded together, so pass many short
        texts at once."""
        if len(self._numbers) >= self._limit or self._chars >= 16 * self._limit:
            self._clear()
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        if new := self._numbers.new:
            self._numbers.new = []
            ids, counts = self._encode(new)
            self._starts = self._put(self._starts, self._held, self._used + np.cumsum(counts) - counts)
            self._counts = self._put(self._counts, self._held, counts)
            self._ids = self._put(self._ids, self._used, ids)
            self._held, self._used = self._held + len(new), self._used + len(ids)
            self._chars += sum(map(len, new))
        counts = self._counts[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        found = self._ids[np.repeat(self._starts[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([len(text) for text in texts])]
        return np.split(found, cuts[:-1])


def text_groups(texts: Iterable[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """Cut texts into runs of about so many characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
