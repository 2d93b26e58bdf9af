"""Relative Lempel-Ziv parsing of a word sequence against a small set of reference sequences."""

from bisect import bisect_right
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_ROOT = 0


class Factor(NamedTuple):
    """A match between `words[start:end]` and the words at `offset` in reference number `reference`."""

    start: int
    end: int
    reference: int
    offset: int


def find_long_factors(
    words: Sequence[Hashable], references: Sequence[Sequence[Hashable]], min_words: int
) -> list[Factor]:
    """Return factors of at least `min_words` words that together cover every match of that length.

    Each factor is extended greedily while it still matches some reference. A standard parse would
    then restart at the boundary, which could split a long match into two short factors. To avoid
    this, the next factor is also extended backwards, so factors may overlap.
    """
    if len(words) < min_words or not references:
        return []
    if words in references:
        return [Factor(0, len(words), references.index(words), 0)]
    reference_starts = list(
        accumulate((len(reference) + 1 for reference in references), initial=0)
    )
    automaton = _SuffixAutomaton(
        [word for reference in references for word in (*reference, None)]
    )
    factors = []
    for end, length, source_end in automaton.maximal_matches(words, min_words):
        source_start = source_end - length
        reference_index = bisect_right(reference_starts, source_start) - 1
        factors.append(
            Factor(
                end - length,
                end,
                reference_index,
                source_start - reference_starts[reference_index],
            )
        )
    return factors


class _SuffixAutomaton:
    """Recognises every substring of a sequence and is built in linear time (Blumer et al., 1985).

    A state represents the substrings that share the same set of end positions. Each state has its
    transitions by next word (`_moves`), the length of its longest substring (`_longest`), one of
    its end positions (`_ends`) and a suffix link (`_links`).
    """

    def __init__(self, words: Sequence[Hashable]):
        transitions = [{}]
        max_lengths = [0]
        suffix_links = [-1]
        end_positions = [0]
        last = _ROOT
        for end, word in enumerate(words, 1):
            state, last = last, len(transitions)
            transitions.append({})
            max_lengths.append(end)
            suffix_links.append(_ROOT)
            end_positions.append(end)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][word]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                max_lengths.append(max_lengths[state] + 1)
                suffix_links.append(suffix_links[target])
                end_positions.append(end_positions[target])
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._moves = transitions
        self._longest = max_lengths
        self._links = suffix_links
        self._ends = end_positions

    def maximal_matches(
        self, words: Sequence[Hashable], min_words: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end in `words`, length, end in the indexed sequence) for each maximal match.

        A match is maximal if it cannot be extended in either direction.
        """
        transitions, state, length = self._moves, _ROOT, 0
        for position, word in enumerate(words):
            if word not in transitions[state]:
                if length >= min_words:
                    yield position, length, self._ends[state]
                while state != _ROOT and word not in transitions[state]:
                    state = self._links[state]
                length = self._longest[state]
                if word not in transitions[state]:
                    continue
            state = transitions[state][word]
            length = length + 1
        if length >= min_words:
            yield len(words), length, self._ends[state]
