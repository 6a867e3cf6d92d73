"""Viterbi subword segmentation that reuses search state across words with a common prefix.

The best segmentation of a prefix does not depend on what follows it. Visiting words in sorted order
is a depth-first traversal of their trie, so a stack with one forward state per character suffices:
for each word, pop back to the prefix shared with the previous word and score only the suffix.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

# The score and last piece of the best segmentation of a prefix.
State = tuple[float, str]
# Computes the state of ``word[:end]`` from the states of all shorter prefixes.
Step = Callable[[list[State], str, int], State]

# SentencePiece's penalty for an unknown character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_PAIRS = 400_000


def split_words(words: Iterable[str], step: Step) -> Iterator[tuple[str, list[str]]]:
    """Yield each word in sorted order with its best segmentation. Each trie node is scored once."""
    states: list[State] = [(0.0, "")]
    prev_word = ""
    for word in sorted(words):
        depth = 1
        for prev_char, char in zip(prev_word, word):
            if prev_char != char:
                break
            depth += 1
        del states[depth:]
        for end in range(depth, len(word) + 1):
            states.append(step(states, word, end))

        pieces, end = [], len(word)
        while end:
            pieces.append(piece := states[end][1])
            end -= len(piece)
        yield word, pieces[::-1]
        prev_word = word


def unigram_step(scores: Mapping[str, float]) -> Step:
    """Build a step function that sums log probabilities. Ties go to the longer last piece."""
    max_piece_len = max(map(len, scores))
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

    def step(states: list[State], word: str, end: int) -> State:
        last_char = word[end - 1]
        best = (states[end - 1][0] + scores.get(last_char, unknown_score), last_char)
        for start in range(end - 2, max(end - max_piece_len, 0) - 1, -1):
            piece = word[start:end]
            if (
                piece in scores
                and (score := states[start][0] + scores[piece]) >= best[0]
            ):
                best = (score, piece)
        return best

    return step


def merge_step(priorities: Mapping[str, float]) -> Step:
    """Build a step function that reproduces byte-pair encoding (BPE).

    BPE scores are merge priorities, so summing them would give ids that the model never produces.
    Instead, a segmentation matches BPE if and only if each adjacent pair of pieces is the BPE
    output for its concatenated text, since the first merge across their boundary would also happen
    for the pair in isolation. Such transitions score 0 and all others are invalid, which leaves one
    transition into each state.
    """
    pair_cache: dict[tuple[str, str], bool] = {}

    def step(states: list[State], word: str, end: int) -> State:
        start = end - 1
        piece = word[start]
        while True:
            score, prev = states[start]
            is_valid = pair_cache.get((prev, piece))
            if is_valid is None:
                if len(pair_cache) > _REMEMBERED_PAIRS:
                    pair_cache.clear()
                is_valid = pair_cache[prev, piece] = (
                    _apply_merges(prev + piece, priorities)[-1] == piece
                )
            if is_valid:
                return score, piece
            start -= 1
            while (piece := word[start:end]) not in priorities:
                start -= 1

    return step


def _apply_merges(text: str, priorities: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to a short text, highest priority first and leftmost on ties."""
    parts = list(text)
    while len(parts) > 1:
        scores = [
            priorities.get(left + right, -math.inf)
            for left, right in zip(parts, parts[1:])
        ]
        if (best := max(scores)) == -math.inf:
            break
        i = scores.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
