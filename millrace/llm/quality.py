"""Quality filtering by weak supervision.

Heuristic rules (labelling functions) vote good, vote bad or abstain based on metrics computed over the full text. No
rule can reject a document outright: `LabelModel` estimates each rule's reliability from the whole corpus, and a
document is kept if it is more likely good than bad. Only two hard filters apply regardless of the votes, dropping
texts that are too short to score or mostly repetition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from millrace.llm.arrays import factorize_rows, segment_sums
from millrace.llm.frames import nest_columns, unnest_columns, flatten_struct
from millrace.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from millrace.llm.texts import TextBatch, WordSpans, byte_class, apply_text_udf
from millrace.operators.frames import create_small_dataframe

# Characters are classified by their leading UTF-8 byte. Digits count as letters, as do non-ASCII characters outside
# the symbol and punctuation ranges.
_COUNTED_BYTE_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z0-9\xC3-\xE1\xE3-\xEF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_exclamations": byte_class(rb"!"),
}
_NON_NEWLINE = byte_class(rb"[^\n]")
_ENDS_SENTENCE = byte_class(rb"""[.?!"')]""")
_ENDS_PLAIN_WORD = byte_class(rb"[A-Za-z\x80-\xBF]")

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the of and to in a is that for it as was with be by on are this from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al lo como
""".encode().split()

QUALITY_METRICS = (
    "n_words",
    *_COUNTED_BYTE_CLASSES,
    "n_plain_words",
    "n_stop_words",
    "n_repeat_words",
    "n_stutters",
    "n_lines",
    "n_closed_lines",
    "n_dup_lines",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on metrics or other columns. Abstains if neither is true."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        return expr(
            f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.01 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.75 * n_words",
    ),
    Rule(
        "stop_words",
        bad="n_stop_words < 0.06 * n_words",
        good="n_stop_words > 0.15 * n_words",
    ),
    Rule(
        "shouting",
        bad="n_capitals > 0.4 * n_letters OR n_exclamations > 0.2 * n_words",
        good="n_capitals < 0.1 * n_letters",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
    ),
    Rule(
        "stutters",
        bad="n_stutters > 0.15 * n_words",
        good="n_stutters < 0.03 * n_words",
    ),
    Rule(
        "repetition",
        bad="n_repeat_words > 0.4 * n_words OR n_dup_lines > 0.5 * n_lines",
        good="n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_closed_lines < 0.3 * n_lines",
        good="n_closed_lines > 0.7 * n_lines",
    ),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns, computed over the full `text`, replacing any columns of the same name.

    Null text is treated as empty. Words are split on ASCII whitespace, and blank lines are ignored.

    - `n_plain_words`: words that end in a letter.
    - `n_stutters`: words equal to the previous word.
    - `n_repeat_words`: words in a trigram that occurs more than once in the text.
    - `n_closed_lines`: lines that end in terminal punctuation.
    - `n_dup_lines`: lines equal to an earlier line.
    """
    return flatten_struct(
        docs,
        apply_text_udf(
            _compute_text_metrics,
            ", ".join(f"{name} bigint" for name in QUALITY_METRICS),
        ),
    )


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's reliability from the votes on all documents in `metrics_df`."""
    return LabelModel.fit(metrics_df, _votes(rules), len(rules))


def score_quality(
    metrics_df: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add `votes`, `quality` (probability the document is good), `base_failed` (failed a hard filter) and `kept`."""
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return (
        metrics_df.withColumn("votes", _votes(rules))
        .withColumns(
            {"quality": model.probability(col("votes")), "base_failed": base_failed}
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with columns unchanged. Texts are scanned twice and never shuffled.

    Only `text` is used, so other columns may be null or have any name. Null and empty texts are dropped as too short.
    Duplicate rows all contribute to the fit and get the same result. Empty input returns an empty result.
    """
    metrics_df = add_quality_metrics(nest_columns(docs, "text"))
    return unnest_columns(
        score_quality(
            metrics_df, fit_label_model(metrics_df, rules), rules, min_quality
        ).filter("kept")
    )


def build_rule_report(
    metrics_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per `rule` with its estimated `accuracy` and log-odds weights, `bad_vote` and `good_vote`."""
    model = fit_label_model(metrics_df, rules)
    rule_stats = np.column_stack(
        [model.accuracies, model.evidence[:, [BAD + 1, GOOD + 1]]]
    ).tolist()
    rows = [(rule.name, *stats) for rule, stats in zip(rules, rule_stats, strict=True)]
    return create_small_dataframe(
        metrics_df.sparkSession,
        rows,
        "rule string, accuracy double, bad_vote double, good_vote double",
    )


def _votes(rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote for rule in rules))


def _compute_text_metrics(texts: TextBatch) -> dict[str, np.ndarray]:
    byte_values, words = texts.codes, texts.words()
    word_ids, vocabulary = words.encoded()
    row_ids = words.rows()
    histograms = np.array(
        [
            np.bincount(byte_values[start:end], minlength=256)
            for start, end in pairwise(texts.bounds)
        ]
    )
    is_stop_word = pc.is_in(
        vocabulary, pa.array(_STOP_WORDS, vocabulary.type)
    ).to_numpy(zero_copy_only=False)
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    return {
        "n_words": np.diff(words.bounds),
        **{
            name: histograms @ np.frombuffer(table, np.uint8)
            for name, table in _COUNTED_BYTE_CLASSES.items()
        },
        "n_plain_words": segment_sums(
            np.frombuffer(_ENDS_PLAIN_WORD, bool)[byte_values[words.ends - 1]],
            words.bounds,
        ),
        "n_stop_words": segment_sums(is_stop_word[word_ids], words.bounds),
        "n_repeat_words": segment_sums(
            _in_repeated_trigram(word_ids, row_ids), words.bounds
        ),
        "n_stutters": np.bincount(row_ids[1:][repeats_previous], minlength=len(texts)),
        **_compute_line_metrics(words),
    }


def _in_repeated_trigram(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    trigram_ids = factorize_rows(
        row_ids[starts], word_ids[starts], word_ids[starts + 1], word_ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _compute_line_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    texts = words.texts
    lines = texts.words(_NON_NEWLINE)
    cumulative_words = np.searchsorted(words.starts, lines.ends)
    has_words = cumulative_words > np.searchsorted(words.starts, lines.starts)
    row_ids = lines.rows()[has_words]
    ends_sentence = np.frombuffer(_ENDS_SENTENCE, bool)[
        texts.codes[words.ends[cumulative_words[has_words] - 1] - 1]
    ]
    _, unique_indices = np.unique(
        factorize_rows(row_ids, lines.encoded()[0][has_words]), return_index=True
    )
    n_lines = np.bincount(row_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_closed_lines": np.bincount(row_ids[ends_sentence], minlength=len(texts)),
        "n_dup_lines": n_lines
        - np.bincount(row_ids[unique_indices], minlength=len(texts)),
    }
