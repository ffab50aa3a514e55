"""Fuzzy lexicon lookup using a trie and Levenshtein automata.

Each word has a Levenshtein automaton that accepts strings within a bounded edit distance. Intersecting it with the
lexicon trie visits only the prefixes that can still match. The automaton is bit-parallel, with one bitmask per edit
distance (Wu and Manber, 1992), so the traversal is vectorised over all words in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from millrace.llm.arrays import concat_ranges

MAX_EDITS = 2

# A bitmask uses one bit per character of a word and needs headroom for a shift.
MAX_TERM_LENGTH = 28

# A term ending in this wildcard is a stem, which matches words by prefix.
SUFFIX_WILDCARD = "*"


def edits_allowed(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms and stems allow no edits, to limit false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(SUFFIX_WILDCARD)
        else 1 if len(term) < 8 else MAX_EDITS
    )


class LexiconTrie:
    """Array-backed trie, numbered breadth-first so that each node's children form a contiguous range."""

    def __init__(self, terms: Sequence[str]):
        literals = [term.removesuffix(SUFFIX_WILDCARD) for term in terms]
        if not all(0 < len(literal) <= MAX_TERM_LENGTH for literal in literals):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {""} | {
            literal[:end] for literal in literals for end in range(1, len(literal) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        parents = [nodes[prefix[:-1]] for prefix in nodes if prefix]
        self._children = 1 + np.searchsorted(parents, np.arange(len(nodes) + 1))
        self._letters = np.array(
            [ord(prefix[-1:] or "\0") for prefix in nodes], np.uint32
        )
        self._terms, self._stems = np.full((2, len(nodes)), -1)
        # Pruning bounds for each subtree: the maximum edit distance and the range of word lengths that could match.
        self._edits, self._longest = np.zeros((2, len(nodes)), int)
        self._shortest = np.full(len(nodes), MAX_TERM_LENGTH)
        for term_id, (term, literal) in enumerate(zip(terms, literals, strict=True)):
            path = [nodes[literal[:end]] for end in range(1, len(literal) + 1)]
            edits = edits_allowed(term)
            is_stem = term != literal
            (self._stems if is_stem else self._terms)[path[-1]] = term_id
            np.maximum.at(self._edits, path, edits)
            np.maximum.at(
                self._longest,
                path,
                MAX_TERM_LENGTH if is_stem else len(literal) + edits,
            )
            np.minimum.at(self._shortest, path, len(literal) - edits)
        self._term_edits = np.array([edits_allowed(term) for term in terms], int)

    def nearest(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index and edit distance. The index is -1 if no term is within its edit limit.

        Each word in `words` is newline-terminated. Its first letter must match the term's, since misspellings meant
        to stay readable preserve it. A prefix match on a stem counts as one edit and applies only to words of up to
        `MAX_TERM_LENGTH` characters. Ties are broken by the lowest term index.
        """
        letters = np.frombuffer(
            (words + "\0" * 2 * MAX_EDITS).encode("utf-32-le"), np.uint32
        )
        ends = np.flatnonzero(letters == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]
        lengths = ends - starts
        term_count = max(1, len(self._term_edits))
        best_matches = np.full(len(starts), (MAX_EDITS + 1) * term_count)

        initials = self._letters[: self._children[1]]
        nodes = np.searchsorted(initials, letters[starts], side="right") - 1
        word_ids = np.flatnonzero((initials[nodes] == letters[starts]) & (nodes > 0))
        nodes = nodes[word_ids]
        # Bit i of states[d] is set if the word's first i letters are within edit distance d of the node's prefix.
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1, dtype=np.uint32))[:, None] - 1,
            len(word_ids),
            axis=1,
        )
        depth = 0
        while len(word_ids):
            valid = np.flatnonzero(
                (self._shortest[nodes] <= lengths[word_ids])
                & (lengths[word_ids] <= self._longest[nodes])
            )
            word_ids = word_ids[valid]
            nodes = nodes[valid]
            states = states.take(valid, axis=1)
            accept_bits = np.uint32(1) << lengths[word_ids].astype(np.uint32)
            states = _advance_states(
                states,
                _match_bitmask(letters, starts[word_ids], self._letters[nodes], depth),
            ) & (2 * accept_bits - 1)

            terminal = np.flatnonzero(self._terms[nodes] >= 0)
            terms = self._terms[nodes[terminal]]
            distances = (states[:, terminal] & accept_bits[terminal] == 0).sum(axis=0)
            is_match = distances <= self._term_edits[terms]
            np.minimum.at(
                best_matches,
                word_ids[terminal[is_match]],
                (distances * term_count + terms)[is_match],
            )
            stem_matches = np.flatnonzero(
                (self._stems[nodes] >= 0)
                & (states[0] > 0)
                & (lengths[word_ids] <= MAX_TERM_LENGTH)
            )
            np.minimum.at(
                best_matches,
                word_ids[stem_matches],
                term_count + self._stems[nodes[stem_matches]],
            )

            active = np.flatnonzero(states[self._edits[nodes], np.arange(len(nodes))])
            child_counts = np.diff(self._children)[nodes[active]]
            nodes = concat_ranges(self._children[nodes[active]], child_counts)
            active = np.repeat(active, child_counts)
            word_ids = word_ids[active]
            states = states.take(active, axis=1)
            depth = depth + 1
        distances, terms = np.divmod(best_matches, term_count)
        return np.where(distances <= MAX_EDITS, terms, -1), distances


def _match_bitmask(
    letters: np.ndarray, starts: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Return masks with bit i + 1 set if a word's letter i equals its target, for i within `MAX_EDITS` of `depth`."""
    mask = np.zeros(len(starts), np.uint32)
    for position in range(max(0, depth - MAX_EDITS), depth + MAX_EDITS + 1):
        mask |= (letters[position:][starts] == targets) * np.uint32(2 << position)
    return mask


def _advance_states(states: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Advance the states by one letter of the term, allowing a match, deletion, substitution or insertion."""
    next_states = states << 1 & matches
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
