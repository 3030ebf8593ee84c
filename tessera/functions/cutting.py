"""Cutting a run of Chinese characters into lexicon words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

HAN_RUN = re.compile("[一-龥]+")


class WordCutter:
    """A lexicon as a prefix tree, and the ways to cut a run by it.

    The tree is one dictionary of all words and their beginnings, so a search from a place
    ends as soon as no word goes on, and the time to cut a run grows with its length.
    """

    def __init__(self, words: Iterator[tuple[str, int | None]]):
        self.known: dict[str, float | None] = {}
        for word, freq in words:
            for end in range(1, len(word)):
                self.known.setdefault(word[:end])
            self.known[word] = math.log(freq) if freq and freq > 0 else 0.0

    def lengths(self, run: str, at: int) -> list[int]:
        """The lengths of all words that start at a place, ascending."""
        found = []
        for end in range(at + 1, len(run) + 1):
            part = run[at:end]
            if part not in self.known:
                break
            if self.known[part] is not None:
                found.append(end - at)
        return found

    def smart(self, run: str) -> Iterator[tuple[int, int]]:
        """The longest word at each place, else one character."""
        at = 0
        while at < len(run):
            length = max(self.lengths(run, at), default=1)
            yield at, at + length
            at += length

    def fine(self, run: str) -> Iterator[tuple[int, int]]:
        """Every word, overlaps included, and each character that none covers."""
        covered = 0
        for at in range(len(run)):
            found = self.lengths(run, at)
            covered = max(covered, at + max(found, default=0))
            for length in found or ([1] if covered <= at else []):
                yield at, at + length

    def complex(self, run: str) -> Iterator[tuple[int, int]]:
        """The first word of the best chunk of up to three words at each place.

        Best is the greatest total length, then the fewest words, then the most even lengths,
        then the greatest log frequency of one-character words, then the longest first word.
        """
        size, choices = len(run), {}

        def words(at: int) -> list[int]:
            if at not in choices:
                found = self.lengths(run, at)
                choices[at] = found if found[:1] == [1] else [1, *found]
            return choices[at]

        def chunks(at: int, left: int) -> Iterator[tuple[int, ...]]:
            for length in words(at):
                if left > 1 and at + length < size:
                    for rest in chunks(at + length, left - 1):
                        yield length, *rest
                else:
                    yield (length,)

        def worth(at: int, chunk: tuple[int, ...]) -> tuple:
            single = 0.0
            for length in chunk:
                if length == 1:
                    single += self.known.get(run[at]) or 0.0
                at += length
            return -len(chunk), -sum(n * n for n in chunk), single, chunk[0]

        at = 0
        while at < size:
            length = 1
            if len(words(at)) > 1:
                found = list(chunks(at, 3))
                longest = max(map(sum, found))
                length = max((worth(at, c) for c in found if sum(c) == longest))[-1]
            yield at, at + length
            choices.pop(at, None)
            at += length

    def cut_text(self, text: str | None, mode: str) -> tuple[list[list[int]], list[list[str]]]:
        """Per run of Chinese characters, where its words start in the text, and the words."""
        starts, words = [], []
        for found in HAN_RUN.finditer(text or ""):
            run, first = found.group(), found.start()
            cuts = list(getattr(self, mode)(run))
            starts.append([first + a for a, _ in cuts])
            words.append([run[a:b] for a, b in cuts])
        return starts, words
