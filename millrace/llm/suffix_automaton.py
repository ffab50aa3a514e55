"""A generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. Its suffix link points to their shorter suffixes."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        self._ends: list[list[tuple[int, int]]] = [[]]
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                self._ends[state].append((sequence_index, end))
        self._linked_from: list[list[int]] = [[] for _ in self._links]
        for state, link in enumerate(self._links[1:], start=1):
            self._linked_from[link].append(state)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def extensions(self, state: int) -> list[int]:
        """Return `state` and its descendants in the suffix link tree."""
        states = [state]
        for current in states:
            states.extend(self._linked_from[current])
        return states

    def occurrences(self, state: int) -> list[tuple[int, int]]:
        """Return (sequence index, end position) for each occurrence of the state's substrings."""
        return [
            end
            for descendant in self.extensions(state)
            for end in self._ends[descendant]
        ]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._solid_target(last, token)
        new_state = self._add_state(self._longest[last] + 1, link=0, moves={})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the target of the transition on `token`, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, max_length: int, link: int, moves: dict[int, int]) -> int:
        self._moves.append(moves)
        self._links.append(link)
        self._longest.append(max_length)
        self._ends.append([])
        return len(self._moves) - 1
