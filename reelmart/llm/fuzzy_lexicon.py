"""Fuzzy lexicon lookup using Levenshtein automata over a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, each with its
minimum edit distance. States are built lazily and cached, so once the cache is warm a lookup costs one
dictionary access per character, regardless of lexicon size. The last character of a stem leads to a dedicated
wildcard node, which loops on any character.
"""

from collections.abc import Iterable
from functools import reduce
from operator import getitem
from typing import NamedTuple

STEM_WILDCARD = "*"
LETTERS_PER_EDIT = 5
MAX_TRANSITIONS = 1_000_000


class Match(NamedTuple):
    edits: int
    term: str


def _match_sort_key(match: Match) -> tuple[int, bool, int, str]:
    is_stem = match.term.endswith(STEM_WILDCARD)
    return match.edits, is_stem, -len(match.term) if is_stem else 0, match.term


class _TrieNode:
    """Trie node for a term prefix. ``allowance`` is the largest edit budget of any term with that prefix."""

    __slots__ = ("allowance", "children", "is_ending", "term")

    def __init__(self):
        self.allowance = 0
        self.children: dict[str, _TrieNode] = {}
        self.is_ending = False
        self.term: str | None = None


class _State(dict):
    """Automaton state that lazily maps each input character to the next state."""

    def __init__(self, lexicon: "FuzzyLexicon", edits_by_node: dict[_TrieNode, int]):
        self._lexicon = lexicon
        self.reached = edits_by_node
        candidates = (
            Match(edits, node.term)
            for node, edits in edits_by_node.items()
            if node.term is not None
        )
        matches = (
            candidate
            for candidate in candidates
            if candidate.edits <= lexicon.allowance(candidate.term)
        )
        self.match = min(matches, key=_match_sort_key, default=None)

    def __missing__(self, char: str) -> "_State":
        self[char] = next_state = self._lexicon.follow(self, char)
        return next_state


class FuzzyLexicon:
    """Lexicon that allows one edit per five characters of a term, up to ``max_edits``. Shorter terms match exactly.

    A term ending in ``*`` is a stem and matches any word with that prefix, within the same edit budget. Substituting
    or deleting a stem's last character yields a shorter stem, so it is allowed only within that stem's edit budget.
    """

    def __init__(self, terms: Iterable[str], max_edits: int):
        self._max_edits = max_edits
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for edge_label in (
                [*term[:-2], term[-2:]] if term.endswith(STEM_WILDCARD) else term
            ):
                path.append(path[-1].children.setdefault(edge_label, _TrieNode()))
            path[-1].term, path[-1].is_ending = term, term.endswith(STEM_WILDCARD)
            for node in path:
                node.allowance = max(node.allowance, self.allowance(term))
        self._forget_states()

    def allowance(self, term: str) -> int:
        return min(
            self._max_edits, len(term.removesuffix(STEM_WILDCARD)) // LETTERS_PER_EDIT
        )

    def nearest(self, word: str) -> Match | None:
        """Return the match with the smallest Levenshtein distance, or None if no term matches.

        Ties go to the alphabetically first whole word, or failing that to the longest stem.
        """
        if self._transitions > MAX_TRANSITIONS:
            self._forget_states()
        return reduce(getitem, word, self._start).match

    def follow(self, state: _State, char: str) -> _State:
        """Return the state after consuming ``char`` as an insertion, wildcard match, exact match or substitution."""
        self._transitions += 1
        steps = [
            (node, edits + (not node.is_ending))
            for node, edits in state.reached.items()
        ]
        for node, edits in state.reached.items():
            steps += [
                (child, edits)
                for edge_label, child in node.children.items()
                if edge_label[0] == char
            ]
            steps += self._edited_steps(node, edits)
        return self._state_of(steps)

    def _edited_steps(self, node: _TrieNode, edits: int) -> list[tuple[_TrieNode, int]]:
        """Return the ``(node, edits)`` pairs reachable with one more substitution or deletion."""
        if edits >= node.allowance:
            return []
        children = node.children.values()
        return [
            (child, edits + 1)
            for child in children
            if not child.is_ending or edits < self.allowance(child.term[:-2])
        ]

    def _state_of(self, steps: list[tuple[_TrieNode, int]]) -> _State:
        """Get or create the state for the given nodes and all nodes reachable from them by deletions."""
        edits_by_node = {}
        while steps:
            node, edits = steps.pop()
            if edits < edits_by_node.get(node, node.allowance + 1):
                edits_by_node[node] = edits
                steps += self._edited_steps(node, edits)
        key = frozenset(edits_by_node.items())
        if key not in self._states:
            self._states[key] = _State(self, edits_by_node)
        return self._states[key]

    def _forget_states(self) -> None:
        self._states, self._transitions = {}, 0
        self._start = self._state_of([(self._root, 0)])
