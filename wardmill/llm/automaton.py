"""A generalised suffix automaton (Blumer et al. 1987) indexing all substrings of several sequences in linear space."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings that share the same end positions. State 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._longest = [0]
        self._ends: dict[int, list[tuple[int, int]]] = {}
        for seq_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                self._ends.setdefault(state, []).append((seq_id, end))

        self._linked_from: dict[int, list[int]] = {}
        self._wholes: list[tuple] = [()] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._longest.__getitem__):
            self._linked_from.setdefault(self._links[state], []).append(state)
            full_matches = [
                (seq_id, end)
                for seq_id, end in self._ends.get(state, ())
                if end == len(sequences[seq_id])
            ]
            self._wholes[state] = (*full_matches, *self._wholes[self._links[state]])

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest indexed substring that ends at each token."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        states, lengths = [], []
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            states.append(state)
            lengths.append(length)
        return states, lengths

    def occurrences(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield the sequence index and end position of each occurrence of the state's substrings."""
        stack = [state]
        while stack:
            state = stack.pop()
            yield from self._ends.get(state, ())
            stack += self._linked_from.get(state, ())

    def whole_sequences(self, state: int, length: int) -> list[int]:
        """Return the indices of the sequences that are suffixes of the match with this state and length."""
        return [
            seq_id for seq_id, seq_length in self._wholes[state] if seq_length <= length
        ]

    def _add_state(self, max_length: int, suffix_link: int, transitions: dict) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._links) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state reached on ``token``, cloning it if it also represents longer substrings."""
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
