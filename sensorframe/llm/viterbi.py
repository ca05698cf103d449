"""Batch Viterbi segmentation that reuses computation across words with a common prefix.

Visiting words in sorted order is a depth-first traversal of their trie. The search keeps one state per node on the path
to the current word. Moving to the next word pops the states past the common prefix and computes only the new suffix.

In a unigram model, each state holds the highest total piece score for its prefix. BPE has no such objective: its output
is the unique segmentation in which every pair of adjacent pieces, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For BPE, the search therefore rejects all other
transitions, and the only remaining path is exactly the result of applying the merges.
"""

import functools
import math
from collections.abc import Iterable, Iterator, Mapping

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class SharedPrefixViterbi:
    """Segments words into the pieces in `scores`. Each unknown character becomes a separate piece."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._is_bpe = is_bpe
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:size] for piece in scores for size in range(1, len(piece) + 1)
        }
        self._may_follow = functools.lru_cache(1 << 17)(self._stay_apart)
        self.visited_nodes = 0

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each distinct word and its pieces, in sorted order."""
        # State per trie depth: (forward score, last piece of the best path, earliest start of a candidate piece).
        path = [(0.0, "", 0)]
        prev_word = ""
        for word in sorted(set(words)):
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            self._descend(path, word)
            self.visited_nodes += len(word) - prefix_len
            pieces, end = [], len(word)
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield word, pieces[::-1]
            prev_word = word

    def _descend(self, path: list[tuple[float, str, int]], word: str) -> None:
        scores = self._scores
        prefixes = self._beginnings
        is_bpe = self._is_bpe
        is_valid_pair = self._may_follow
        min_start = path[-1][2]
        for end in range(len(path), len(word) + 1):
            while word[min_start:end] not in prefixes and min_start < end - 1:
                min_start += 1
            best_score, best_piece = -math.inf, word[end - 1]
            for start in range(min_start, end):
                piece = word[start:end]
                score = scores.get(
                    piece, self._unknown_score if start == end - 1 else None
                )
                if score is None:
                    continue
                forward_score, prev_piece, _ = path[start]
                if is_bpe:
                    if is_valid_pair(prev_piece, piece):
                        best_score = forward_score + score
                        best_piece = piece
                        break
                elif forward_score + score > best_score:
                    best_score = forward_score + score
                    best_piece = piece
            path.append((best_score, best_piece, min_start))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces reproduces those pieces.

        The highest-scoring pair is merged first, with ties going to the leftmost.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            idx = merge_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == ([left, right] if left else [right])
