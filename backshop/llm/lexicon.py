"""Fuzzy matching of words against a lexicon (based on Schulz and Mihov, 2002).

A Levenshtein automaton is intersected with the lexicon's trie: each state is the set of trie nodes
reachable from the input prefix within the allowed edit distance. The result is compiled to a DFA once, so
matching a word costs one table lookup per character regardless of lexicon size. Transposing two
adjacent characters counts as one edit.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from backshop.llm.words import Words

# A term ending in this wildcard is a stem: it matches words with one or more additional characters.
SUFFIX_WILDCARD = "*"

# Leetspeak digits used to evade filters. These substitutions do not count as edits.
LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

# Symbols that can mask any letter inside a word.
_MASK_PATTERN = "[*!@$#]"
_MASKED_WORD = re.compile(rf"(?<!\w)\w++(?:{_MASK_PATTERN}++\w++)++")
_MASK_IN_USE = re.compile(rf"{_MASK_PATTERN}\w")

_DEAD, _START = 0, 1


def allowed_edits(term: str, max_edits: int) -> int:
    """Return the edit budget: 1 from five letters, 2 from nine, etc., up to `max_edits`. Stems need two more letters."""
    effective_length = len(term) - 3 * term.endswith(SUFFIX_WILDCARD)
    return max(0, min(max_edits, (effective_length - 1) // 4))


class Lexicon:
    """Lowercase terms compiled to a DFA that finds each word's closest match. Ties go to the earlier term."""

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        self.terms = list(terms)
        self.max_edits = max_edits
        trie = _Trie(
            [term.translate(str.maketrans(LEET_SUBSTITUTIONS)) for term in terms],
            max_edits,
        )
        alphabet = sorted(
            {char for edges in trie.edges for char in edges} - {SUFFIX_WILDCARD}
        )
        # Column 0 of the transition table covers all characters that appear in no term.
        self._columns = np.zeros(
            max(map(ord, [*alphabet, *LEET_SUBSTITUTIONS.values()])) + 2, np.int32
        )
        self._columns[[ord(char) for char in alphabet]] = range(1, len(alphabet) + 1)
        for digit, char in LEET_SUBSTITUTIONS.items():
            self._columns[ord(digit)] = self._columns[ord(char)]

        states = [frozenset(), trie.reach([(0, 0)])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = []

        def get_or_create_state_id(state: frozenset) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            transitions.append(
                [get_or_create_state_id(trie.step(state, None))] * (len(alphabet) + 1)
            )
            next_chars = {
                char
                for node, _ in state
                for char in (*trie.edges[node], *trie.swaps.get(node, ()))
            }
            for char in sorted(next_chars - {SUFFIX_WILDCARD}):
                transitions[-1][self._columns[ord(char)]] = get_or_create_state_id(
                    trie.step(state, char)
                )
        self._table = np.array(transitions, np.int32)
        self._edits, self._accepted = np.array(
            [trie.nearest(state) for state in states]
        ).T

    def unmasked(self, text: str) -> str:
        """Replace masked words such as `id*ot` with the first matching term, if any. Text length is preserved."""

        def unmask_word(match: re.Match) -> str:
            visible_chars = [
                (i, char) for i, char in enumerate(match[0]) if char.isalnum()
            ]
            candidates = (term for term in self.terms if len(term) == len(match[0]))
            return next(
                (
                    term
                    for term in candidates
                    if all(term[i] == char.lower() for i, char in visible_chars)
                ),
                match[0],
            )

        return (
            _MASKED_WORD.sub(unmask_word, text) if _MASK_IN_USE.search(text) else text
        )

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of each match."""
        states = np.full(len(words.starts), _START, np.int32)
        active = np.arange(len(states))
        lengths = words.ends - words.starts
        # Only wildcard suffixes can match beyond this length, and they no longer change the state.
        for position in range(
            max(map(len, self.terms), default=0) + self.max_edits + 1
        ):
            columns = self._columns.take(
                words.folded[words.starts[active] + position], mode="clip"
            )
            states[active] = next_states = self._table[states[active], columns]
            active = active[(next_states != _DEAD) & (lengths[active] > position + 1)]
        matched = np.flatnonzero(self._accepted[states] >= 0)
        return matched, self._accepted[states[matched]], self._edits[states[matched]]


class _Trie:
    """Trie of terms with Levenshtein automaton transitions over sets of (node, edits) pairs."""

    def __init__(self, terms: Sequence[str], max_edits: int):
        self.edges = [{}]
        self.budgets = [max_edits]
        self.ends = {}
        for term_idx, term in enumerate(terms):
            node, budget = 0, allowed_edits(term, max_edits)
            for char in term:
                node = self.edges[node].setdefault(char, len(self.edges))
                if node == len(self.edges):
                    self.edges.append(
                        {SUFFIX_WILDCARD: node} if char == SUFFIX_WILDCARD else {}
                    )
                    self.budgets.append(0)
                self.budgets[node] = max(self.budgets[node], budget)
            self.ends.setdefault(node, (term_idx, budget))

        # Transpositions use an intermediate node: the second character enters it and the first returns to the trie.
        self._trie_nodes = len(self.edges)
        self.swaps = defaultdict(lambda: defaultdict(list))
        for node in range(self._trie_nodes):
            for first, child in self.edges[node].items():
                for second, grandchild in self.edges[child].items():
                    if second not in (first, SUFFIX_WILDCARD):
                        self.swaps[node][second].append(len(self.edges))
                        self.edges.append({first: grandchild})
                        self.budgets.append(self.budgets[grandchild])

    def reach(self, transitions: list[tuple[int, int]]) -> frozenset:
        """Return the epsilon closure of `transitions` under deletions, with the minimum edit count for each node."""
        min_edits = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < min_edits.get(node, self.budgets[node] + 1):
                min_edits[node] = edits
                transitions += [
                    (child, edits + 1) for child in self.edges[node].values()
                ]
        return frozenset(min_edits.items())

    def step(self, state: frozenset, char: str | None) -> frozenset:
        """Return the state after consuming `char` as a match, substitution, insertion or transposition."""
        transitions = [
            (node, edits + 1) for node, edits in state if node < self._trie_nodes
        ]
        for node, edits in state:
            transitions += [
                (swap_node, edits + 1)
                for swap_node in self.swaps.get(node, {}).get(char, ())
            ]
            transitions += [
                (child, edits + (label not in (char, SUFFIX_WILDCARD)))
                for label, child in self.edges[node].items()
            ]
        return self.reach(transitions)

    def nearest(self, state: frozenset) -> tuple[int, int]:
        """Return (edit distance, term index) for the closest term accepted in `state`, or (0, -1) if there is none."""
        candidates = [
            (edits, *self.ends[node]) for node, edits in state if node in self.ends
        ]
        return min(
            (
                (edits, term_idx)
                for edits, term_idx, budget in candidates
                if edits <= budget
            ),
            default=(0, -1),
        )
