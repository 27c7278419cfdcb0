"""A word-level generalised suffix automaton for vectorised matching of texts against test items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from pricetrail.llm.arrays import runs

UNKNOWN = -1
_ROOT = 0
_LANE_WORDS = 256


class SuffixAutomaton:
    """Matches any contiguous word sequence of any item, and indexes the items' windows.

    ``items`` are non-empty sequences of word IDs. The windows of item ``i`` are its n-grams of
    ``window_sizes[i]`` words. The automaton has at most two states per input word.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        transitions, links, depths = _build_automaton(items)
        self._alphabet = max((max(item) for item in items), default=0) + 1
        self._longest_item = max(map(len, items), default=0)
        self._links = np.array(links)
        self._depths = np.array(depths)
        edges = np.fromiter(
            (
                (state * self._alphabet + word, target)
                for state, state_transitions in enumerate(transitions)
                for word, target in state_transitions.items()
            ),
            np.dtype((np.int64, 2)),
        )
        edges = np.vstack(
            (edges[np.argsort(edges[:, 0])], [np.iinfo(np.int64).max, _ROOT])
        )
        self._keys, self._targets = edges.T.copy()

        self._windows = defaultdict(set)
        for item_index, (item, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            state = _ROOT
            for prefix_length, word in enumerate(item, 1):
                state = transitions[state][word]
                while depths[links[state]] >= window_size:
                    state = links[state]
                if prefix_length >= window_size:
                    self._windows[state].add((window_size, item_index))
        # For each state, the minimum match length needed to complete a window.
        self._enough = np.full(len(links), self._longest_item + 1)
        for state in np.argsort(self._depths)[1:].tolist():
            state_window_sizes = (
                window_size for window_size, _ in self._windows.get(state, ())
            )
            self._enough[state] = min([self._enough[links[state]], *state_window_sizes])

    def walk(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word and the length of the longest match ending there.

        :data:`UNKNOWN` resets the match. Runs of known words are processed in lockstep as vector
        lanes. A long run is split across lanes that overlap by the length of the longest item.
        """
        states, match_lengths = np.zeros((2, len(words)), np.int32)
        positions, stops = self._lanes(*runs(words != UNKNOWN))
        lane_states, lane_match_lengths = np.zeros((2, len(positions)), np.int64)
        while len(positions):
            self._step(lane_states, lane_match_lengths, words[positions])
            is_longer = lane_match_lengths > match_lengths[positions]
            states[positions[is_longer]], match_lengths[positions[is_longer]] = (
                lane_states[is_longer],
                lane_match_lengths[is_longer],
            )
            is_active = positions + 1 < stops
            positions = positions[is_active] + 1
            stops = stops[is_active]
            lane_states = lane_states[is_active]
            lane_match_lengths = lane_match_lengths[is_active]
        return states, match_lengths

    def ends_window(self, states: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
        """Flag the positions at which a window ends, given the output of :meth:`walk`."""
        return match_lengths >= self._enough[states]

    def windows_at(self, state: int, match_length: int) -> list[tuple[int, int]]:
        """Return ``(window_size, item_index)`` for each window that is a suffix of the match."""
        matches = []
        while match_length >= self._enough[state]:
            matches += [
                window
                for window in self._windows.get(state, ())
                if window[0] <= match_length
            ]
            state = self._links[state]
        return matches

    def _lanes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        stride = max(_LANE_WORDS, self._longest_item)
        width = stride + self._longest_item
        lane_starts, run_stops = [starts], [stops]
        while (needs_split := stops - starts > width).any():
            starts = starts[needs_split] + stride
            stops = stops[needs_split]
            lane_starts.append(starts)
            run_stops.append(stops)
        lane_starts = np.concatenate(lane_starts)
        return lane_starts, np.minimum(np.concatenate(run_stops), lane_starts + width)

    def _step(
        self, states: np.ndarray, match_lengths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance every lane in place, following suffix links when its word has no transition."""
        lanes = np.arange(len(states))
        while len(lanes):
            keys = states[lanes] * self._alphabet + words[lanes]
            edge_indices = np.searchsorted(self._keys, keys)
            has_transition = self._keys[edge_indices] == keys
            states[lanes[has_transition]] = self._targets[edge_indices[has_transition]]
            lanes = lanes[~has_transition]
            states[lanes] = self._links[states[lanes]]
            match_lengths[lanes] = self._depths[states[lanes]]
        match_lengths += 1


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build each state's transitions, suffix link and max length with Blumer's online algorithm."""
    transitions, links, depths = [{}], [-1], [0]

    def add_state(state_transitions: dict[int, int], link: int, depth: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        depths.append(depth)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return or create the state whose longest string is that of ``state`` plus ``word``."""
        target = transitions[state][word]
        if depths[target] == depths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(transitions[target]), links[target], depths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = _ROOT
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, _ROOT, depths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, depths
