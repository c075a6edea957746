"""A word-level suffix automaton over test items, indexing the windows (n-grams) that signal contamination.

Its states are equivalence classes of the items' substrings (Blumer et al., "The smallest automaton
recognizing the subwords of a text", 1985). While scanning a text word by word, it tracks the longest
word sequence that ends at the current position and occurs in any item.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """A suffix automaton over items given as word id sequences, each with its own window length."""

    def __init__(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        builder = _AutomatonBuilder(items)
        window_items = builder.windows(items, window_lengths)
        # Flat arrays use a tenth of the memory of the dictionaries needed during construction.
        self._link = array("i", builder.link)
        self._longest = array("i", builder.longest)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._word = array("i", chain.from_iterable(map(sorted, builder.edges)))
        self._target = array(
            "i", (edges[word] for edges in builder.edges for word in sorted(edges))
        )

        # Windows ending at a state or its suffix-link ancestors form a linked list, longest first.
        windows = sorted(window_items)
        self.window_length = array("i", (length for _, length in windows))
        self._first_holder = array(
            "i",
            accumulate((len(window_items[window]) for window in windows), initial=0),
        )
        self._holder = array(
            "i", chain.from_iterable(window_items[window] for window in windows)
        )
        self._window = array("i", [_NONE]) * len(builder.link)
        self._shorter = array("i", [_NONE]) * len(windows)
        for state in sorted(
            range(1, len(builder.link)), key=builder.longest.__getitem__
        ):
            self._window[state] = self._window[builder.link[state]]
            for window in range(
                bisect_left(windows, (state,)), bisect_left(windows, (state + 1,))
            ):
                self._shorter[window], self._window[state] = self._window[state], window

    def holders(self, window: int) -> Sequence[int]:
        """Return the indices of the items that contain this window."""
        return self._holder[self._first_holder[window] : self._first_holder[window + 1]]

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end position, window id, longest match length at that position) for each window match.

        Every word must occur in at least one item; an unknown word would only reset to the root state.
        """
        edge_offsets = self._first_edge
        labels = self._word
        suffix_links = self._link
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while True:
                edges_end = edge_offsets[state + 1]
                edge = bisect_left(labels, word, edge_offsets[state], edges_end)
                if edge < edges_end and labels[edge] == word:
                    break
                state = suffix_links[state]
                match_length = self._longest[state]
            state = self._target[edge]
            match_length = match_length + 1
            window = self._window[state]
            while window != _NONE:
                if self.window_length[window] <= match_length:
                    yield end, window, match_length
                window = self._shorter[window]


class _AutomatonBuilder:
    """Builds the automaton, tracking each state's edges, suffix link and longest string length."""

    def __init__(self, items: Sequence[Sequence[int]]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.longest = [_NONE], [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

    def windows(
        self, items: Sequence[Sequence[int]], lengths: Sequence[int]
    ) -> dict[tuple[int, int], list[int]]:
        """Map each distinct window, uniquely keyed by (state, length), to the items that contain it."""
        window_items = defaultdict(list)
        for item_index, (item, length) in enumerate(zip(items, lengths, strict=True)):
            state, window_states = _ROOT, set()
            for end, word in enumerate(item, 1):
                state = self.edges[state][word]
                while self.longest[self.link[state]] >= length:
                    state = self.link[state]
                if end >= length:
                    window_states.add(state)
            for state in window_states:
                window_items[state, length].append(item_index)
        return window_items

    def _extend(self, last_state: int, word: int) -> int:
        """Get or create the state for the longest string of ``last_state`` followed by ``word``."""
        if word in self.edges[last_state]:
            return self._successor(last_state, word)
        new_state = self._add({}, _ROOT, self.longest[last_state] + 1)
        state = last_state
        while state != _NONE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._successor(state, word)
        return new_state

    def _successor(self, state: int, word: int) -> int:
        """Return an existing edge's target state, cloning it if it also represents longer strings."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        self.edges.append(edges)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1
