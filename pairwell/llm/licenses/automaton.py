"""Generalised suffix automaton: the minimal automaton for all substrings of multiple sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), restarting at the root per sequence.

    A state represents the substrings that share the same end positions. ``ends[state]`` lists those
    positions as ``(sequence, end)``, with ``end`` exclusive. ``whole[state]`` lists the sequences
    that are a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                self.ends[state].append((sequence_id, end))
        self.whole = [
            [i for i, end in ends if end == len(sequences[i])] for ends in self.ends
        ]
        states_by_length = sorted(
            range(1, len(self.ends)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.whole[state] += self.whole[self._link[state]]
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest suffix found in any sequence, per symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._solid_target(last, symbol)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``symbol``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][symbol]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], max_length
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        self.ends.append([])
        return len(self.ends) - 1
