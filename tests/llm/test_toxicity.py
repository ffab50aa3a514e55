"""Tests for fuzzy matching against brute-force edit distance, and for toxicity scoring. The insults are synthetic."""

from __future__ import annotations

from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.lexicon import (
    SUFFIX_WILDCARD,
    MAX_TERM_LENGTH,
    LexiconTrie,
    edits_allowed,
)
from millrace.llm.queries import toxicity_scores
from millrace.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from millrace.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

WORDS = st.text("abé", min_size=1, max_size=11)
STEMS = WORDS.map(lambda word: word + SUFFIX_WILDCARD)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def match_distance(word, term):
    if term.endswith(SUFFIX_WILDCARD):
        return (
            1 if word.startswith(term[:-1]) and len(word) <= MAX_TERM_LENGTH else None
        )
    distance = edit_distance(word, term)
    return distance if word[0] == term[0] and distance <= edits_allowed(term) else None


def scores(spark, texts, model):
    return [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(make_corpus_df(spark, texts), model), "doc_id", "score"
        )
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.lists(WORDS, max_size=30, unique=True),
    st.sets(STEMS, max_size=5),
    st.lists(WORDS, max_size=30),
)
def test_lexicon_trie_finds_nearest_term(terms, stems, random_words):
    words = [
        *random_words,
        "a" * 70,
        *(
            term[:3] + infix + term[4:]
            for term in terms
            for infix in ("", "b", "éé", "aba")
        ),
    ]
    words += [
        stem[:-1].ljust(length, "b")
        for stem in stems
        for length in (0, 12, MAX_TERM_LENGTH, MAX_TERM_LENGTH + 1)
    ]
    terms = sorted([*terms, *stems], key=lambda term: crc32(term.encode()))
    for word, term_index, distance in zip(
        words, *LexiconTrie(terms).nearest("\n".join([*words, ""])), strict=True
    ):
        candidates = (
            (match_distance(word, candidate), i) for i, candidate in enumerate(terms)
        )
        expected = min(
            (pair for pair in candidates if pair[0] is not None), default=None
        )
        assert (None if term_index < 0 else (distance, term_index)) == expected


def test_flags_misspelled_abuse_but_not_quotations(spark):
    toxic_texts = [
        "What an idiot.",
        "You are such a M0R0N!",
        "you stuupid, worthlss l*ser",
        "disgustinggg, patehtic id!ot",
    ]
    toxic_texts += ["'Go away', you idiot, 'now'.", "You’re a clown, aren’t you"]
    benign_texts = [
        'She wrote "what an idiot" on it.',
        "The word moron is an insult.",
        "Il a dit « idiot » hier.",
    ]
    benign_texts += [
        "He shouted “stupid clown” and left.",
        "A scam, a scrum and a dome.",
    ]
    actual = scores(spark, toxic_texts + benign_texts, ToxicityModel.from_terms())
    assert [score >= 0.5 for score in actual] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)


def test_learns_new_terms_and_benign_fuzzy_matches_from_labels(spark):
    rng = Random(0)
    insults = ("grumblefish", "snorkwit", "dunderplop", "loser")
    suffixes = (
        " ".join(rng.sample(insults, 2)) if i % 5 == 0 else "lower" for i in range(300)
    )
    texts = [f"{generate_prose(rng, 40)} {suffix}" for suffix in suffixes]
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)] + [(1, None), (None, 1)]
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity(make_corpus_df(spark, texts), labels)
    unseen_texts = [
        "a grumblefish and snorkwit",
        "a grumbelfish and snorkwitt",
        "lower and lower",
        "plain",
    ]
    actual = scores(spark, unseen_texts, model)
    assert [score >= 0.5 for score in actual] == [True, True, False, False]


def test_learns_shared_stem_from_variants_seen_only_once(spark):
    rng = Random(0)
    insults = (
        " ".join(f"snork{suffix}" for suffix in generate_words(rng, 3 * (i % 5 == 0)))
        for i in range(200)
    )
    texts = [f"{generate_prose(rng, 40)} {insult}" for insult in insults]
    labels = create_small_dataframe(
        spark, [(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int"
    )
    unseen_texts = [
        "a snorkish, snorky snorkwit",
        'He wrote "a snorkish, snorky snorkwit" there.',
        "snoring and snorting",
    ]
    actual = scores(
        spark, unseen_texts, fit_toxicity(make_corpus_df(spark, texts), labels)
    )
    assert [score >= 0.5 for score in actual] == [True, False, False]


def test_classifies_held_out_documents_with_high_recall_and_few_false_positives(
    spark, large_dir
):
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    result_pdf = toxicity_scores(spark, large_dir).toPandas()
    assert result_pdf.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    positive_rates = (
        result_pdf[result_pdf.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    labels.loc[
        [crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id], "toxic"
    ] = 1
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, small_dir)
    )


def test_handles_edge_case_and_long_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, f"{generate_prose(Random(1), 150_000)} you stupid idiot"]
    docs = with_conflicting_columns(
        make_corpus_df(spark, texts * 2, [*range(len(texts))] * 2)
    )
    labels = docs.selectExpr("doc_id", f"int(doc_id = {len(EDGE_CASE_TEXTS)}) AS toxic")
    result_df = score_toxicity(docs, fit_toxicity(docs, labels))
    predictions = collect_sorted_tuples(
        result_df.selectExpr(
            "doc_id", "score >= 0.5", "score BETWEEN 0 AND 1", "top_term IS NULL"
        )
    )
    assert predictions[::2] == predictions[1::2]
    assert predictions[::2] == [
        (i, i == len(EDGE_CASE_TEXTS), True, i < len(EDGE_CASE_TEXTS))
        for i in range(len(texts))
    ]
    assert_input_columns_preserved(result_df, "score")
