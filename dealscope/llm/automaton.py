"""A generalised suffix automaton over word sequences that indexes every substring of every test item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link and longest substring length. Uses at most two states per word."""

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        automaton = cls([{}], [-1], [0])
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = automaton._extend(state, word)
        return automaton

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions, links, lengths = self
        state = length = 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, ROOT)
            length = length + 1 if state != ROOT else 0
            yield state, length

    def window_states(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``width`` words. ``sequence`` must already be indexed."""
        state = ROOT
        for words_read, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if words_read >= width:
                yield state

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, ROOT, self.lengths[last] + 1)
        while last != -1 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.links[last]
        if last != -1:
            self.links[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state != -1 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
