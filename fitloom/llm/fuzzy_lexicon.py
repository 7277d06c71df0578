"""Fuzzy matching of words against a lexicon using a Levenshtein automaton over a trie.

Each automaton state is the set of trie nodes reachable from the input so far, with the minimum edit distance to
each. A branch is pruned once no term in its subtree allows more edits. States and transitions are computed
lazily and cached in a transition table, so arrays of words advance with one vectorized lookup per character.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.words import get_bytes_and_offsets

# A term allows one additional edit for each length threshold it reaches.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# Leetspeak characters used in place of letters to evade filters. These substitutions do not count as edits.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MAX_STATES = 100_000

NO_TERM = -1
_UNKNOWN, _DEAD, _START = -1, 0, 1


def max_edit_distance(term: str) -> int:
    """Return the maximum number of insertions, deletions and substitutions allowed when matching ``term``."""
    return sum(len(term) >= threshold for threshold in EDIT_LENGTH_THRESHOLDS)


class FuzzyLexicon:
    """Fuzzy-matches words against ``terms``. Matches are ranked by edit distance, with ties broken by term order."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        self.children: list[dict[str, int]] = [{}]
        self.budgets = [len(EDIT_LENGTH_THRESHOLDS)]
        self.term_at: dict[int, int] = {}
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        # Index 0 represents all out-of-alphabet characters.
        self.alphabet = ["", *sorted(set("".join(terms)) | set(LEET_SUBSTITUTIONS))]
        self.letter_of = np.zeros(ord(self.alphabet[-1]) + 2, np.int32)
        self.letter_of[list(map(ord, self.alphabet[1:]))] = range(1, len(self.alphabet))
        self._forget_states()

    def _insert(self, number: int, term: str) -> None:
        node = 0
        for char in term:
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
                self.budgets.append(0)
            self.budgets[node] = max(self.budgets[node], max_edit_distance(term))
        self.term_at.setdefault(node, number)

    def _forget_states(self) -> None:
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.state_numbers: dict[tuple, int] = {}
        self.accepted: list[list[int]] = []
        self.transitions = np.full((256, len(self.alphabet)), _UNKNOWN, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _state(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the state id for these ``(node, edits)`` pairs and their closure under deletions."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self.budgets[node] + 1):
                min_edits[node] = edits
                if edits < self.budgets[node]:
                    pending.extend(
                        (child, edits + 1) for child in self.children[node].values()
                    )
        state = tuple(sorted(min_edits.items()))
        if state not in self.state_numbers:
            self.state_numbers[state] = len(self.states)
            self.states.append(state)
            candidates = [
                (edits, self.term_at[node])
                for node, edits in state
                if node in self.term_at
            ]
            matches = [
                (edits, index)
                for edits, index in candidates
                if edits <= max_edit_distance(self.terms[index])
            ]
            self.accepted.append([index for _, index in sorted(matches)])
            if len(self.states) > len(self.transitions):
                self.transitions = np.vstack(
                    [self.transitions, np.full_like(self.transitions, _UNKNOWN)]
                )
        return self.state_numbers[state]

    def _read(self, state: int, char: str) -> int:
        """Return the next state after consuming ``char`` as a match, insertion or substitution."""
        variants = char + LEET_SUBSTITUTIONS.get(char, "")
        successors = []
        for node, edits in self.states[state]:
            children = self.children[node]
            successors.extend(
                (children[variant], edits)
                for variant in variants
                if variant in children
            )
            if edits < self.budgets[node]:
                successors.extend(
                    (next_node, edits + 1) for next_node in (node, *children.values())
                )
        return self._state(successors)

    def _advance(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        is_unknown = self.transitions[states, char_ids] == _UNKNOWN
        for state, char_id in set(
            zip(states[is_unknown].tolist(), char_ids[is_unknown].tolist())
        ):
            next_state = self._read(state, self.alphabet[char_id])
            self.transitions[state, char_id] = next_state
        return self.transitions[states, char_ids]

    def _final_states(self, words: pa.Array) -> np.ndarray:
        if len(self.states) > MAX_STATES:
            self._forget_states()
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        char_ids = self.letter_of.take(code_points, mode="clip")
        lengths = pc.utf8_length(words).to_numpy()
        starts = np.cumsum(lengths) - lengths
        states = np.full(len(words), _START)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            states[active] = self._advance(
                states[active], char_ids[starts[active] + position]
            )
            position += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        return states

    def match(self, words: pa.Array) -> np.ndarray:
        """Return the index of the best-matching term for each word, or ``NO_TERM`` if there is no match."""
        states = self._final_states(words)
        return np.array(
            [matches[0] if matches else NO_TERM for matches in self.accepted]
        )[states]

    def match_all(self, words: pa.Array) -> pa.ListArray:
        """Return the indices of all matching terms for each word, best match first."""
        states = self._final_states(words)
        return pa.array(self.accepted, pa.list_(pa.int32())).take(states)
