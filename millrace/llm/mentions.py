"""Lexicon term matching, with context scoring to distinguish abusive mentions from quoted ones."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import run_bounds
from millrace.llm.lexicon import MAX_EDITS, LexiconTrie
from millrace.llm.texts import NON_WHITESPACE, TextBatch, WordSpans, byte_class

_LETTERS = byte_class(rb"[a-z0-9\x80-\xFF]")
_QUOTES = byte_class(rb"""["']""")

# Leetspeak substitutions. Symbols are decoded only when they appear between two word characters.
_LEET_SYMBOLS = byte_class(rb"[@$!*]")
_LEET_SYMBOL_TABLE = np.frombuffer(bytes.maketrans(b"@$!*", b"asiu"), np.uint8)
_LEET_DIGIT_TABLE = bytes.maketrans(b"013457", b"oieast")

# UTF-8 byte patterns for typographic quotes (including the inner space used in French) and other punctuation.
_TYPOGRAPHIC_QUOTES = (
    r"\xE2\x80[\x98-\x9F]|\xC2\xAB(?: |\xC2\xA0)?|(?: |\xC2\xA0)?\xC2\xBB"
)
_OTHER_PUNCTUATION = r"\xE2\x80[\x80-\xBF]|\xC2[\xA0-\xBF]|\xF0\x9F[\x80-\xBF]{2}"

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
_REPORTING_CUES = """
    said says wrote writes called calls calling quoted quote shouted tweeted word term phrase slur insult means
    sagte schrieb nannte zitat wort begriff beleidigung
    dit écrit traité citation mot terme insulte
    dijo escribió llamó palabra término insulto
""".encode().split()
_SECOND_PERSON_CUES = (
    "you your yourself dich dein deine bist toi vous eres usted".encode().split()
)

# Log odds that a mention is abusive: a baseline, plus adjustments for quotation marks and for an adjacent cue word.
# A cue's weight decays with distance and is zero outside the context window.
_BASE_LOG_ODDS = 2.0
_QUOTED_LOG_ODDS = -4.0
_CUE_LOG_ODDS = np.array(
    [-4.0] * len(_REPORTING_CUES) + [2.0] * len(_SECOND_PERSON_CUES) + [0.0]
)
_WINDOW_WORDS = 6
_MAX_QUOTE_DISTANCE_WORDS = 15


class Mentions(NamedTuple):
    """Mentions grouped by text, term and edit distance, with each group's maximum and total abuse score."""

    rows: np.ndarray
    terms: np.ndarray
    distances: np.ndarray
    highest: np.ndarray
    total: np.ndarray


def plain_words(texts: TextBatch) -> WordSpans:
    """Tokenise texts after normalising quotation marks, lowercasing ASCII letters and decoding leetspeak."""
    if any(lead_byte in texts.data for lead_byte in (b"\xc2", b"\xe2", b"\xf0")):
        normalised = pc.replace_substring_regex(
            texts.to_arrow(), _TYPOGRAPHIC_QUOTES, '"'
        )
        texts = TextBatch.of(
            pc.replace_substring_regex(normalised, _OTHER_PUNCTUATION, " ")
        )
    data = texts.data.lower().translate(_LEET_DIGIT_TABLE)
    codes = np.frombuffer(data, np.uint8).copy()
    is_letter = np.frombuffer(_LETTERS, bool)
    symbol_offsets = 1 + np.flatnonzero(
        np.frombuffer(data.translate(_LEET_SYMBOLS), bool)[1:-1]
    )
    symbol_offsets = symbol_offsets[
        is_letter[codes[symbol_offsets - 1]] & is_letter[codes[symbol_offsets + 1]]
    ]
    codes[symbol_offsets] = _LEET_SYMBOL_TABLE[codes[symbol_offsets]]
    return TextBatch(codes.tobytes(), texts.bounds).words(_LETTERS)


def serialise_vocabulary(vocabulary: pa.Array) -> str:
    """Return the vocabulary as a string of Unicode-lowercased, newline-terminated words."""
    lines = pc.binary_join_element_wise(vocabulary.cast(pa.binary()), b"", b"\n")
    return TextBatch.of(lines).data.decode(errors="replace").lower()


def find_mentions(words: WordSpans, trie: LexiconTrie) -> Mentions:
    ids, vocabulary = words.encoded()
    terms, distances = trie.nearest(serialise_vocabulary(vocabulary))
    positions = np.flatnonzero(terms[ids] >= 0)
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    cues = (
        pc.index_in(
            vocabulary, pa.array(_REPORTING_CUES + _SECOND_PERSON_CUES, vocabulary.type)
        )
        .fill_null(-1)
        .to_numpy()
    )
    log_odds = _BASE_LOG_ODDS + _QUOTED_LOG_ODDS * _is_quoted(words, positions, rows)
    for offset in (*range(-_WINDOW_WORDS, 0), *range(1, _WINDOW_WORDS + 1)):
        in_bounds = (words.bounds[rows] <= positions + offset) & (
            positions + offset < words.bounds[rows + 1]
        )
        log_odds[in_bounds] += _CUE_LOG_ODDS[
            cues[ids[positions[in_bounds] + offset]]
        ] * (1 - (abs(offset) - 1) / _WINDOW_WORDS)

    terms = terms[ids[positions]]
    distances = distances[ids[positions]]
    order = np.lexsort((terms * (MAX_EDITS + 1) + distances, rows))
    rows = rows[order]
    terms = terms[order]
    distances = distances[order]
    scores = 1 / (1 + np.exp(-log_odds[order]))
    group_starts = run_bounds(rows, terms, distances)[:-1]
    max_scores = np.maximum.reduceat(scores, group_starts)
    total_scores = np.add.reduceat(scores, group_starts)
    return Mentions(
        rows[group_starts],
        terms[group_starts],
        distances[group_starts],
        max_scores,
        total_scores,
    )


def _is_quoted(words: WordSpans, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return whether the nearest quotes around each word are an opening and a closing one within the distance limit."""
    texts = words.texts
    quote_offsets = np.flatnonzero(np.frombuffer(texts.data.translate(_QUOTES), bool))
    prev_byte = np.where(
        np.isin(quote_offsets, texts.bounds), ord(" "), texts.codes[quote_offsets - 1]
    )
    next_byte = np.where(
        np.isin(quote_offsets + 1, texts.bounds),
        ord(" "),
        texts.codes.take(quote_offsets + 1, mode="clip"),
    )
    is_letter = np.frombuffer(_LETTERS, bool)
    is_non_space = np.frombuffer(NON_WHITESPACE, bool)
    is_opening = is_letter[next_byte] & ~is_letter[prev_byte]
    is_closing = is_non_space[prev_byte] & ~is_letter[next_byte]
    quote_offsets = quote_offsets[is_opening | is_closing]
    is_opening = is_opening[is_opening | is_closing]

    next_quote = np.searchsorted(quote_offsets, words.starts[positions])
    quoted = (next_quote > 0) & (next_quote < len(quote_offsets))
    next_quote = next_quote[quoted]
    positions = positions[quoted]
    rows = rows[quoted]
    left = quote_offsets[next_quote - 1]
    right = quote_offsets[next_quote]
    quoted[quoted] = (
        is_opening[next_quote - 1]
        & ~is_opening[next_quote]
        & (left >= texts.bounds[rows])
        & (right < texts.bounds[rows + 1])
        & (positions - np.searchsorted(words.starts, left) <= _MAX_QUOTE_DISTANCE_WORDS)
        & (
            np.searchsorted(words.starts, right) - positions
            <= _MAX_QUOTE_DISTANCE_WORDS
        )
    )
    return quoted
