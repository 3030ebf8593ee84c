"""The best segmentations of texts into the pieces of a SentencePiece model, and back."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, nsmallest
from itertools import count
from math import inf

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
# Scores are multiples of this, so that their sums are exact and ties are real ties.
UNIT = 2.0**-20
# A segmentation: what it costs more than the best one, and its ids as 32-bit numbers.
Choice = tuple[float, bytes]
# Longer words are neither remembered nor laid out together with others.
MOST_LETTERS = 64
# Characters of the words whose lattices are made at once.
LETTERS_AT_ONCE = 50_000


def _octets(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _best_ahead(arcs: list[list[tuple[int, float, bytes]]]) -> list[float]:
    """The best score of every prefix."""
    ahead = [0.0]
    for here in arcs:
        ahead.append(max([ahead[start] + score for start, score, _ in here]))
    return ahead


class PieceTree:
    """The pieces as a tree of their beginnings, searched from many places at a time."""

    def __init__(self, begun: dict[str, tuple[float, bytes] | None], worst: float):
        nodes = {"": 0} | {part: k for k, part in enumerate(begun, 1)}
        steps = sorted((nodes[part[:-1]] << 21 | ord(part[-1]), nodes[part]) for part in begun)
        self.steps, self.reached = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        # One more node stands for a character without a piece, and the last place for no node, -1.
        self.no_piece = len(nodes)
        self.scores = np.array([-inf, *(own[0] if own else -inf for own in begun.values()), worst, -inf])
        self.ids = np.array([0, *(int.from_bytes(own[1], "little") if own else 0 for own in begun.values()), 0], "<u4")

    def follow(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The node behind each node and letter, or -1."""
        wanted = nodes << 21 | letters
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        return np.where(self.steps[at] == wanted, self.reached[at], -1)


class PieceLattice:
    """N-best encoding and decoding with the pieces and scores of a model file.

    The score of a segmentation is the sum of its pieces' scores. A character without a
    piece is written in byte pieces and costs ``unknown`` more than the worst one that has one.
    """

    def __init__(self, model_path: str, unknown: float = 10.0, most_words: int = 200_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {
            model.id_to_piece(i): (round(model.get_score(i) / UNIT) * UNIT, _octets(i)) for i in usual
        }
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        octets = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in usual}
        octets |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.octets = np.frombuffer(b"".join(octets.get(i, b"") for i in ids), np.uint8)
        self.n_octets = np.array([len(octets.get(i, b"")) for i in ids])
        self.first_octet = np.cumsum(self.n_octets) - self.n_octets
        letters = [score for piece, (score, _) in self.pieces.items() if len(piece) == 1]
        self.worst = min(letters, default=0.0) - unknown
        self.longest = max(map(len, self.pieces))
        # Every beginning of a piece: where none goes on, no longer piece is there.
        self.begun = {piece[:end]: None for piece in self.pieces for end in range(1, len(piece))} | self.pieces
        self.tree = PieceTree(self.begun, self.worst)
        # Where no piece has a space after another character, words are segmented apart.
        inside = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.words = re.compile("(?s).+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[float, float, bytes]] = {}
        self.known_choices: dict[tuple[str, int], list[Choice]] = {}
        self.most_words = most_words

    def arcs(self, text: str) -> list[list[tuple[int, float, bytes]]]:
        """For every end, the pieces that end there: start, score and ids."""
        found: list[list[tuple[int, float, bytes]]] = [[] for _ in text]
        begun = self.begun
        for start, letter in enumerate(text):
            if letter not in self.pieces:
                found[start].append((start, self.worst, self.ids_of_letter(letter)))
            for end in range(start + 1, len(text) + 1):
                part = text[start:end]
                if part not in begun:
                    break
                piece = begun[part]
                if piece:
                    found[end - 1].append((start, *piece))
        return found

    def ids_of_letter(self, letter: str) -> bytes:
        """The byte pieces of a character that has no piece."""
        return b"".join(_octets(self.bytes.get(b, self.unknown_id)) for b in letter.encode("utf-8", "replace"))

    def best_of_word(self, text: str) -> tuple[float, float, bytes]:
        """The best score, how much the second-best segmentation costs more, and the best ids.

        Every other segmentation uses a piece that the best one does not. The best score
        before a piece, its own and the best score after it add up to the best one with it.
        """
        arcs = self.arcs(text)
        ahead = _best_ahead(arcs)
        best, second, at, ids = ahead[-1], -inf, len(text), []
        behind = [-inf] * len(text) + [0.0]
        for end in range(len(text), 0, -1):
            after, open_end = behind[end], end == at
            for start, score, own in arcs[end - 1]:
                reached = after + score
                if reached > behind[start]:
                    behind[start] = reached
                total = reached + ahead[start]
                if open_end and total == best:
                    open_end, at = False, start
                    ids.append(own)
                elif total > second:
                    second = total
        return best, best - second, b"".join(reversed(ids))

    def best_of_words(self, words: list[str]) -> Iterator[tuple[float, float, bytes]]:
        """``best_of_word`` of each word, all lattices made together.

        Arrays are laid out by place in the word first, so that every step takes one place of
        all words.
        """
        n, size, longest, tree = len(words), max(map(len, words)), self.longest, self.tree
        lengths = np.fromiter(map(len, words), np.int64, n)
        letters = np.array(words, f"U{size}").view(np.uint32).reshape(n, size).T.astype(np.int64)
        # The node of the piece that ends at a place, by its start: the earliest comes first.
        found = np.full((size + 1, longest, n), -1, np.int32)
        start, word = np.nonzero(np.arange(size)[:, None] < lengths)
        node = np.zeros(len(start), np.int64)
        for length in range(1, longest + 1):
            inside = start + length <= lengths[word]
            start, word, node = start[inside], word[inside], node[inside]
            node = tree.follow(node, letters[start + length - 1, word])
            start, word, node = start[node >= 0], word[node >= 0], node[node >= 0]
            found[start + length, longest - length, word] = node
            if length == 1:
                place, own = np.nonzero((np.arange(size)[:, None] < lengths) & (tree.scores[found[1:, -1]] == -inf))
                found[place + 1, -1, own] = tree.no_piece
        scores = tree.scores[found]

        ahead, behind = np.full((size + 1, n), -inf), np.full((size + 1, n), -inf)
        ahead[0], behind[lengths, np.arange(n)] = 0.0, 0.0
        for end in range(1, size + 1):
            reach = min(end, longest)
            ahead[end] = (ahead[end - reach : end] + scores[end, longest - reach :]).max(axis=0)
        best, second, at = ahead[lengths, np.arange(n)], np.full(n, -inf), lengths.copy()
        taken = np.full((n, size), -1, np.int64)
        for end in range(size, 0, -1):
            reach = min(end, longest)
            reached = behind[end] + scores[end, longest - reach :]
            np.maximum(behind[end - reach : end], reached, out=behind[end - reach : end])
            total = reached + ahead[end - reach : end]
            here = np.flatnonzero(at == end)
            piece = (ahead[end - reach : end, here] + scores[end, longest - reach :, here].T).argmax(axis=0)
            total[piece, here] = -inf
            taken[here, end - 1] = found[end, longest - reach + piece, here]
            at[here] = end - reach + piece
            np.maximum(second, total.max(axis=0), out=second)
        ids = tree.ids[taken[taken >= 0]].tobytes()
        ends = (4 * np.cumsum((taken >= 0).sum(axis=1))).tolist()
        own_ids = [ids[first:last] for first, last in zip([0, *ends], ends)]
        for k in np.flatnonzero((taken == tree.no_piece).any(axis=1)):
            places = np.flatnonzero(taken[k] >= 0)
            own_ids[k] = b"".join(
                self.ids_of_letter(words[k][at]) if piece == tree.no_piece else tree.ids[piece].tobytes()
                for at, piece in zip(places.tolist(), taken[k, places].tolist())
            )
        yield from zip(best.tolist(), (best - second).tolist(), own_ids)

    def remember_words(self, texts: Iterable[str]) -> None:
        """Prepare ``encode`` for texts: their new words are segmented together."""
        words = {w for text in texts if text for w in self.split(text) if len(w) <= MOST_LETTERS}
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.most_words:
            self.known.clear()
            new = words
        # Words of about the same length lie together, so that few places stay empty.
        ordered = sorted(new, key=len)
        while ordered:
            part = ordered[-max(1, LETTERS_AT_ONCE // len(ordered[-1])) :]
            del ordered[-len(part) :]
            self.known.update(zip(part, self.best_of_words(part), strict=True))

    def split(self, text: str) -> list[str]:
        """The parts of a text that are segmented apart."""
        return self.words.findall(SPACE + text.replace(" ", SPACE))

    def choices_of_word(self, text: str, n: int) -> list[Choice]:
        """Up to ``n`` segmentations, best first, by A* from the end of the text.

        A forward pass gives the best score of every prefix. It is exactly what the rest of
        a path from the end can still reach, so paths leave the queue in order of score.
        """
        arcs = self.arcs(text)
        ahead = _best_ahead(arcs)
        order, found = count(), []
        # Among equal scores the path nearest to the start goes on, so ties cannot pile up.
        queue: list = [(-ahead[-1], len(text), next(order), 0.0, None)]
        while queue and len(found) < n:
            _, end, _, behind, path = heappop(queue)
            if end == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((ahead[-1] - behind, b"".join(ids)))
                continue
            for start, score, own in arcs[end - 1]:
                reached = behind + score
                heappush(queue, (-(reached + ahead[start]), start, next(order), reached, (own, path)))
        return found

    def encode(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """Up to ``n`` segmentations of a text with their scores, best first.

        Much faster after ``remember_words`` of the text.
        """
        if not text:
            return [(0.0, b"")]
        words = self.split(text)
        made = list(map(self.known.get, words))
        for k, own in enumerate(made):
            if own is None:
                made[k] = self.best_of_word(words[k])
        scores, gaps, ids = map(list, zip(*made))
        best = sum(scores)
        # Only the n - 1 words with the cheapest second choice can differ in the n best.
        open_words = [(gap, k) for gap, k in nsmallest(n - 1, zip(gaps, count())) if gap < inf]
        choices = {}
        for _, k in open_words:
            own = self.known_choices.get((words[k], n))
            if own is None:
                own = self.choices_of_word(words[k], n)
                if len(self.known_choices) >= self.most_words // 10:
                    self.known_choices.clear()
                if len(words[k]) <= MOST_LETTERS:
                    self.known_choices[words[k], n] = own
            choices[k] = own
        ranked: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for k, own in choices.items():
            ids[k] = own[0][1]
            ranked = nsmallest(
                n,
                (
                    (cost + more, (*changes, (k, choice)) if choice else changes)
                    for cost, changes in ranked
                    for choice, (more, _) in enumerate(own)
                ),
            )
        found = []
        for cost, changes in ranked:
            changed = ids.copy() if changes else ids
            for k, choice in changes:
                changed[k] = choices[k][choice][1]
            found.append((best - cost, b"".join(changed)))
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts in front."""
        pieces = np.frombuffer(ids, "<u4")
        lengths = self.n_octets[pieces]
        shift = self.first_octet[pieces] - (np.cumsum(lengths) - lengths)
        octets = self.octets[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        return octets.tobytes().decode("utf-8", "replace").removeprefix(" ")


def best_segmentations(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", n: int = 4
) -> DataFrame:
    """Up to ``n`` rows per document, best first: id, ``rank``, ``score``, ``pieces`` (ids)
    and ``decoded``, whether the ids give the text back.

    Whole texts are encoded. A null or empty text has one segmentation without pieces.
    Equal scores keep a fixed order. The model's sign for a space reads back as a space, so
    a text that holds the sign itself is not given back. Repeated rows give repeated
    results; other columns are not read; an empty table gives an empty result.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceLattice(model_path)
        for frame in frames:
            # Long texts have many ids, so a few documents go out at a time.
            for first in range(0, len(frame), 200):
                rows, part = [], frame.iloc[first : first + 200]
                lattice.remember_words(part["text"])
                for row in part.itertuples(index=False):
                    for rank, (score, ids) in enumerate(lattice.encode(row.text or "", n), 1):
                        same = lattice.decode(ids) == (row.text or "")
                        rows.append((row.id, rank, score, np.frombuffer(ids, "<i4"), same))
                yield pd.DataFrame(rows, columns=["id", "rank", "score", "pieces", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInPandas(encode, f"id {kind}, rank int, score double, pieces array<int>, decoded boolean")
        .withColumnRenamed("id", id_col)
    )
