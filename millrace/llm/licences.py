"""Licence notice detection using a generalised suffix automaton. Tolerates reflowing, comment markers and some edits.

A single automaton indexes the tokens of all templates. Streaming a text through it gives the longest template
substring ending at each word. Long matches that appear in the same order in the text and a template are then
chained, and a chain that covers most of its template is reported as a notice. Key phrases are also indexed as
templates, and every occurrence is reported. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import tomllib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.arrays import run_bounds
from millrace.llm.frames import flatten_struct
from millrace.llm.suffix_automaton import SuffixAutomaton
from millrace.llm.texts import TextBatch, WordSpans, byte_class, apply_text_udf

KEY_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_LETTERS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SCHEMA = """
    n_words bigint,
    phrases array<struct<label: string, word: bigint>>,
    notices array<struct<label: string, first_word: bigint, last_word: bigint, coverage: double>>,
    score double
"""

# Thresholds in words: the minimum match length for chaining, the maximum text gap between chained matches, and the
# template length up to which full coverage is required.
_MIN_MATCH_WORDS = 4
_MAX_GAP_WORDS = 30
_SHORT_TEMPLATE_WORDS = 12


class _MatchChain(NamedTuple):
    """Chained matches that span `start` to `end` in the text and end at `template_end` in a single template."""

    end: int
    start: int
    template: int
    template_end: int
    covered: int


def standard_templates() -> dict[str, list[str]]:
    """Load the names and notices of common licences, keyed by label."""
    return tomllib.loads(
        (files(__package__) / "licences.toml").read_text(encoding="utf-8")
    )


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    phrases: Mapping[str, str] = KEY_PHRASES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add `n_words`, `phrases`, `notices` and `score` to `docs`, replacing any columns of the same name.

    Words are runs of letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0. Templates and
    phrases need at least two words. `phrases` lists every key phrase occurrence. `notices` lists non-overlapping
    spans that cover at least `min_coverage` of a template. `score` is the maximum coverage of any template.

    Only `text` is read, without truncation. Null is treated as empty and yields no words or matches. Rows are scanned
    independently, so duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    scanner = _LicenceScanner(
        standard_templates() if templates is None else templates, phrases, min_coverage
    )
    return flatten_struct(docs, apply_text_udf(scanner.scan, _SCHEMA))


class _LicenceScanner:
    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        phrases: Mapping[str, str],
        min_coverage: float,
    ):
        labelled = [
            *phrases.items(),
            *((text, label) for label, texts in templates.items() for text in texts),
        ]
        words = (
            TextBatch.of(pa.array([text.encode() for text, _ in labelled], pa.binary()))
            .lowered()
            .words(_LETTERS)
        )
        tokens, self._vocabulary = words.encoded()
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        if min(map(len, sequences), default=0) < 2:
            raise ValueError(
                "there must be a template or phrase, and each needs two words or more"
            )
        self._labels = [label for _, label in labelled]
        self._lengths = [len(sequence) for sequence in sequences]
        self._needed = [
            max(min_coverage * length, min(length, _SHORT_TEMPLATE_WORDS))
            for length in self._lengths
        ]
        self._pairs = pa.array(
            {
                left << 32 | right
                for sequence in sequences
                for left, right in pairwise(sequence)
            }
        )
        self._automaton = SuffixAutomaton(sequences)
        # Map each state to the templates it fully matches, provided the match is at least as long as the template.
        self._completed: dict[int, list[int]] = defaultdict(list)
        for template_id, sequence in enumerate(sequences):
            *_, (state, _) = self._automaton.matching_statistics(sequence)
            for extension in self._automaton.extensions(state):
                self._completed[extension].append(template_id)
        self._phrase_count = len(phrases)

    def scan(self, texts: TextBatch) -> dict[str, object]:
        words = texts.lowered().words(_LETTERS)
        phrases, matches = ([[] for _ in range(len(texts))] for _ in range(2))
        for row, first_word, tokens in self._known_stretches(words):
            statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise(statistics), start=first_word + 1
            ):
                for template_id in self._completed.get(state, ()):
                    if (template_len := self._lengths[template_id]) <= length:
                        matches[row].append(
                            _MatchChain(
                                end,
                                end - template_len,
                                template_id,
                                template_len,
                                template_len,
                            )
                        )
                        if template_id < self._phrase_count:
                            phrases[row].append(
                                (self._labels[template_id], end - template_len)
                            )
                if length >= max(next_length, _MIN_MATCH_WORDS):
                    occurrences = self._automaton.occurrences(state)
                    matches[row].extend(
                        _MatchChain(end, end - length, *occurrence, length)
                        for occurrence in occurrences
                    )
        chains = [_chain_matches(row_matches) for row_matches in matches]
        return {
            "n_words": np.diff(words.bounds),
            "phrases": phrases,
            "notices": [self._notices(row_chains) for row_chains in chains],
            "score": [
                max(map(self._coverage, row_chains), default=0.0)
                for row_chains in chains
            ],
        }

    def _known_stretches(
        self, words: WordSpans
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row, first word index and tokens of each span in which every bigram occurs in some template.

        Any other bigram would reset the automaton, so only these spans need to be scanned.
        """
        tokens = (
            pc.index_in(words.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        positions = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        positions = positions[
            np.asarray(
                pc.is_in(tokens[positions] << 32 | tokens[positions + 1], self._pairs)
            )
        ]
        positions = positions[~np.isin(positions + 1, words.bounds)]
        runs = run_bounds(positions - np.arange(len(positions)))
        starts = positions[runs[:-1]]
        ends = positions[runs[1:] - 1] + 2
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        for row, start, end in zip(
            rows.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            yield row, start - int(words.bounds[row]), tokens[start:end].tolist()

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._lengths[chain.template]

    def _notices(self, chains: list[_MatchChain]) -> list[tuple[str, int, int, float]]:
        """Select non-overlapping notices, ranked by covered minus missed words as related licences share most words."""
        candidates = [
            chain for chain in chains if chain.covered >= self._needed[chain.template]
        ]
        selected: list[_MatchChain] = []
        for chain in sorted(
            candidates,
            key=lambda chain: self._lengths[chain.template] - 2 * chain.covered,
        ):
            index = bisect_left(selected, (chain.start + 1,))
            if index == len(selected) or selected[index].start >= chain.end:
                selected.insert(index, chain)
        return [
            (
                self._labels[chain.template],
                chain.start,
                chain.end - 1,
                self._coverage(chain),
            )
            for chain in selected
        ]


def _chain_matches(matches: list[_MatchChain]) -> list[_MatchChain]:
    """Return the chain with the highest template coverage ending at each match."""
    by_template: dict[int, list[_MatchChain]] = defaultdict(list)
    for match in sorted(set(matches)):
        chains, best = by_template[match.template], match
        for previous in chains[bisect_left(chains, (match.start - _MAX_GAP_WORDS,)) :]:
            gain = min(
                match.covered,
                match.end - previous.end,
                match.template_end - previous.template_end,
            )
            if gain > 0 and previous.covered + gain > best.covered:
                best = match._replace(
                    start=previous.start, covered=previous.covered + gain
                )
        chains.append(best)
    return [chain for chains in by_template.values() for chain in chains]
