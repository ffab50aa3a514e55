"""Tests for the suffix automaton and key phrases against brute-force search, and for realistic licence notices."""

from __future__ import annotations

import re
import textwrap
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.licences import KEY_PHRASES, scan_licences, standard_templates
from millrace.llm.queries import licence_labels
from millrace.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TOKENS = st.lists(st.integers(0, 2), max_size=14).map(bytes)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            size
            for size in range(1, end + 1)
            if any(text[end - size : end] in seq for seq in sequences)
        ]
        assert length == max(match_lengths, default=0)
        positions = [
            (i, stop)
            for i, seq in enumerate(sequences)
            for stop in range(1, len(seq) + 1)
        ]
        expected = [
            (i, stop)
            for i, stop in positions
            if sequences[i][:stop].endswith(text[end - length : end])
        ]
        assert sorted(automaton.occurrences(state)) == expected


def test_key_phrases_match_every_consecutive_word_occurrence(spark, tmp_path):
    rng = Random(0)
    fragments = "MIT mit Apache general PUBLIC license License licenses GNU under the é 2".split()
    separators = (" ", " ", "\n", "_", "-*", "", "\xa0")
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(90))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "mit", "license", "general public", "license"]
    texts.append(generate_prose(rng, 150_000) + " MIT License" * 3_000)
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, (_, *phrase_stats, labels, score) in zip(
        texts, collect_sorted_tuples(licence_labels(spark, str(tmp_path))), strict=True
    ):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = {
            start: label
            for phrase, label in KEY_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        phrase_labels = ",".join(sorted(set(matches.values())))
        assert phrase_stats == [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            phrase_labels,
        ]
        assert set(matches.values()) <= set(labels.split(",")) and 0 <= score <= 1


def test_distinguishes_similar_licence_notices_in_code_comments(spark):
    notices = [
        (label, text) for label, texts in standard_templates().items() for text in texts
    ]
    uppercased = (
        textwrap.fill(text.encode().upper().decode(), 40) for _, text in notices
    )
    texts = [f"int x;\n{textwrap.indent(text, ' * ')}\nint y;" for text in uppercased]
    rows = scan_licences(make_corpus_df(spark, texts)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.notices)) for row in rows] == [
        [(label, 2, row.n_words - 3, 1.0)]
        for (label, _), row in zip(notices, rows, strict=True)
    ]


def test_matches_are_chained_across_edits_but_not_out_of_order(spark):
    mit = standard_templates()["mit"][-1]
    bsd = standard_templates()["bsd-3-clause"][-1]
    edited_bsd = (
        bsd.replace("the copyright holder", "Example Widgets Ltd")
        .replace("1.", "*")
        .replace("2.", "*")
    )
    reversed_mit = " ".join(reversed(textwrap.wrap(mit, 60)))
    rows = (
        scan_licences(
            make_corpus_df(spark, [f"{edited_bsd}\n\n{mit}", reversed_mit, mit[:150]])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[notice.label for notice in row.notices] for row in rows] == [
        ["bsd-3-clause", "mit"],
        [],
        [],
    ]
    assert 0.9 < rows[0].notices[0].coverage < 1 and 0.2 < rows[2].score < 0.4


def test_handles_custom_templates_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_corpus_df(spark, ["For internal use only!"] * 2, [None, None])
    )
    result_df = scan_licences(docs, {"internal": ["internal use only"]})
    assert (
        collect_sorted_tuples(result_df.selectExpr("notices[0].label"))
        == [("internal",)] * 2
    )
    assert_input_columns_preserved(result_df, "score", "n_words")
