"""Find the best subword segmentation of a text in one pass with an Aho-Corasick automaton."""

from collections import deque
from collections.abc import Mapping
from functools import lru_cache

# A unigram model scores an unknown character this far below its least likely piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**18
_NEG_INF = float("-inf")


class Automaton:
    """An Aho-Corasick trie of the pieces, with failure links and output links. State 0 is the root.

    ``piece[state]`` is the piece matched at that state, if any. ``output[state]`` is the state of
    the longest proper suffix that is a piece, or 0.
    """

    def __init__(self, pieces: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.piece: list[str | None] = [None]
        for piece in pieces:
            state = 0
            for character in piece:
                if character not in self.children[state]:
                    self.children[state][character] = len(self.children)
                    self.children.append({})
                    self.piece.append(None)
                state = self.children[state][character]
            self.piece[state] = piece
        self.failure, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.children[state].items():
                suffix = self.failure[child] = self.step(self.failure[state], character)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state for ``character``, following failure links as needed."""
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)


class Lattice:
    """Viterbi search over all segmentations of a text into scored pieces.

    In a unigram model, a path's score is the sum of its piece scores. In a BPE model (``merges``),
    the scores only rank the merges, and a piece may follow another only if merging their characters
    by rank reproduces both. Exactly one path satisfies this constraint, and it is the BPE encoding.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = dict(scores)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = Automaton(list(scores))
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart) if merges else None
        )

    def best_pieces(self, text: str) -> list[str]:
        """Return the pieces of the best path, breaking ties by the longer last piece.

        A character that no piece covers is emitted as its own piece.
        """
        step = self._automaton.step
        pieces = self._automaton.piece
        output = self._automaton.output
        scores = self._scores
        may_follow = self._may_follow
        path_scores, last_pieces, state = [0.0], [""], 0
        for end, character in enumerate(text, 1):
            state = step(state, character)
            best_score, best_piece = _NEG_INF, character
            match = state if pieces[state] else output[state]
            while match:
                piece = pieces[match]
                start = end - len(piece)
                if may_follow is None:
                    if path_scores[start] + scores[piece] > best_score:
                        best_score = path_scores[start] + scores[piece]
                        best_piece = piece
                elif may_follow(last_pieces[start], piece):
                    best_score, best_piece = 0.0, piece
                    break
                match = output[match]
            if (
                character not in scores
                and path_scores[-1] + self._unknown_score > best_score
            ):
                best_score = path_scores[-1] + self._unknown_score
                best_piece = character
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` reproduces ``right`` as a separate piece.

        Merges are applied in descending score order, leftmost first on ties.
        """
        symbols = list(left + right)
        boundary = len(left) - 1
        get_score = self._scores.get
        pair_scores = [get_score(a + b, _NEG_INF) for a, b in zip(symbols, symbols[1:])]
        while pair_scores and (best_score := max(pair_scores)) > _NEG_INF:
            pos = pair_scores.index(best_score)
            if pos == boundary:
                return False
            boundary -= pos < boundary
            symbols[pos] += symbols.pop(pos + 1)
            del pair_scores[pos]
            if pos:
                pair_scores[pos - 1] = get_score(
                    symbols[pos - 1] + symbols[pos], _NEG_INF
                )
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(symbols[pos] + symbols[pos + 1], _NEG_INF)
        return symbols[-1] == right
