"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram of every item, using at most two states per word.

    An item's *windows* are its n-grams of ``window`` words, or the whole item if it is shorter. Each state
    represents the n-grams that share the same end positions, at most one of which is a window. ``items`` maps
    each state that has a window to the ids of the items containing that window.
    """

    def __init__(self, items: Iterable[tuple[str | None, Sequence[int]]], window: int):
        items = [(item_id, words) for item_id, words in items if words]
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self.shortest_window = min([window, *(len(words) for _, words in items)])
        self.items: dict[int, list[str | None]] = {}
        for item_id, words in items:
            for state in set(self._window_states(words)):
                self.items.setdefault(state, []).append(item_id)

        # For each state, the nearest state on its suffix link chain that has a window, or the root if there is none.
        self._nearest = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self._nearest[state] = (
                state if state in self.items else self._nearest[self._links[state]]
            )

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start, end and state of each window in ``words``, and the length of the longest match ending there."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        nearest = self._nearest
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            window_state = nearest[state]
            while window_state:
                width = min(lengths[window_state], self._window)
                if width <= match_length:
                    yield end - width, end, window_state, match_length
                window_state = nearest[suffix_links[window_state]]

    def _extend(self, last_state: int, word: int) -> int:
        """Extend the prefix represented by ``last_state`` with ``word`` and return the resulting state."""
        if word in self._moves[last_state]:
            return self._split(last_state, word)
        new_state = self._add_state({}, _ROOT, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer n-grams than the transition yields."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _window_states(self, words: Sequence[int]) -> Iterator[int]:
        width = min(len(words), self._window)
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= width:
                state = self._links[state]
            if end >= width:
                yield state
