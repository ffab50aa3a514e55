"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

`lexicon` matches terms and `mentions` scores each match in context. Mention scores are weighted by term and aggregated
into features, which logistic regression maps to a probability. A seed lexicon is enough to run without labels.
Labelled documents are used to learn more terms, identify terms whose fuzzy matches are false positives, and calibrate
the probability. Calibration uses out-of-fold lexicons to avoid overfitting to spuriously correlated terms.
Stems are learned alongside whole words, since a small labelled set contains each inflection of an insult at most once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from millrace.llm.arrays import to_list_array, run_bounds
from millrace.llm.frames import text_or_empty, flatten_struct
from millrace.llm.lexicon import (
    SUFFIX_WILDCARD,
    MAX_TERM_LENGTH,
    MAX_EDITS,
    LexiconTrie,
)
from millrace.llm.mentions import (
    Mentions,
    find_mentions,
    plain_words,
    serialise_vocabulary,
)
from millrace.llm.texts import TextBatch, apply_text_udf
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.frames import union_by_name
from millrace.sources.scratch import materialise

# Common English insults, used as the default seed lexicon for any corpus.
SEED_TERMS = """
    asshole bastard bitch clown cretin dickhead disgusting dumbass idiot imbecile jackass loser moron motherfucker
    pathetic scum scumbag stupid trash vermin worthless
""".split()

_FOLDS = 5
_STEM_LETTERS = 5

# Priors: a seed term's pseudo-count of toxic documents, the fraction of a term's documents that are toxic, the
# expected number of terms in a corpus, and the weight multiplier for each edit distance.
_SEED_DOCUMENTS = 18
_PRIOR_TERM_PRECISION = 0.9
_EXPECTED_TERMS = 200
_EDIT_DISCOUNTS = 0.8 ** np.arange(MAX_EDITS + 1)

# Duplicates of a toxic text make all its rare words candidates, so cap each document's attribution at this many words.
_ATTRIBUTED_WORDS = 8
_MIN_WEIGHT = 0.05

# Mean and standard deviation of the Gaussian prior on the `_build_features` coefficients. Without labels, use the mean.
_PRIOR_COEFFICIENTS = np.array([-3.5, 2.0, 1.0, 3.5, 0.0, 0.0])
_PRIOR_STDDEV = np.array([2.0, 2.0, 2.0, 2.0, 0.25, 0.5])
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model whose size is bounded by its lexicon. `weights[term, edits]` weights one abusive mention."""

    terms: Sequence[str]
    weights: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def from_terms(
        cls,
        terms: Sequence[str] = SEED_TERMS,
        weights: np.ndarray | float = _PRIOR_TERM_PRECISION,
    ) -> ToxicityModel:
        """Build a model without labels. Terms must be single lowercase words or stems ending in `*`."""
        return cls(
            terms,
            np.outer(np.broadcast_to(weights, len(terms)), _EDIT_DISCOUNTS),
            _PRIOR_COEFFICIENTS,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the highest-scoring `top_term`, replacing columns of the same name.

    Only `text` is read, without truncation. Null or empty text gets the low baseline score of a text with no mentions
    and a null term. Rows are scored independently, so duplicates get the same score. Empty input gives empty output.
    """
    score_fn = partial(_score_texts, model=model, trie=LexiconTrie(model.terms))
    return flatten_struct(
        docs, apply_text_udf(score_fn, "score double, top_term string")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` hash-sampled documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Null labels are ignored, and a document with several labels is toxic if any of them is. Falls back to the
    seed-term model unless both classes are present.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = deduplicate_by_key(
        texts.join(sampled_labels, "doc_id"), ["doc_id"], "text"
    )
    # Assign folds by text hash so that duplicates cannot leak across folds.
    examples = materialise(
        examples.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS))), "examples"
    )

    class_counts = np.zeros((2, _FOLDS))
    for toxic, fold, count in examples.groupBy("toxic", "fold").count().collect():
        class_counts[int(toxic), fold] = count
    if not class_counts.any(axis=1).all():
        return ToxicityModel.from_terms(seed_terms)

    candidates = _CandidateTerms.of(examples, seed_terms, class_counts, max_terms)
    fold_models = [
        candidates.model(np.arange(_FOLDS) != fold) for fold in range(_FOLDS)
    ]
    results = _cross_validate(examples, fold_models)
    features = [
        _build_features(
            result.mentions,
            result.n_words,
            _downweight_variants(model, results[:fold] + results[fold + 1 :]).weights,
        )
        for fold, (model, result) in enumerate(zip(fold_models, results, strict=True))
    ]
    coefficients = _fit_logistic_regression(
        np.concatenate(features), np.concatenate([result.toxic for result in results])
    )
    return replace(
        _downweight_variants(candidates.model(np.ones(_FOLDS, bool)), results),
        coefficients=coefficients,
    )


@dataclass(frozen=True)
class _CandidateTerms:
    """Candidate terms with per-fold attribution from toxic documents (`blame`) and non-toxic counts (`clean`)."""

    words: np.ndarray
    is_seed: np.ndarray
    blame: np.ndarray
    clean: np.ndarray
    toxic_share: float
    vocabulary: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        seed_terms: Sequence[str],
        class_counts: np.ndarray,
        max_terms: int,
    ) -> _CandidateTerms:
        def sum_by_fold(expr: str) -> str:
            return f"array({', '.join(f'sum(if(fold = {fold}, {expr}, 0D))' for fold in range(_FOLDS))})"

        def explode_terms(df: DataFrame) -> DataFrame:
            words = apply_text_udf(_distinct_words, "words array<string>")["words"]
            long_words = f"filter(words, word -> length(word) > {_STEM_LETTERS})"
            stems = F.expr(
                f"transform({long_words}, word -> left(word, {_STEM_LETTERS}) || '{SUFFIX_WILDCARD}')"
            )
            word = explode(array_union("words", stems)).alias("word")
            return df.withColumn("words", words).select("doc_id", "fold", "toxic", word)

        counts = (
            explode_terms(examples)
            .groupBy("word")
            .agg(
                count_if("toxic").alias("in_toxic"),
                F.count("*").alias("in_all"),
                F.expr(sum_by_fold("double(NOT toxic)")).alias("clean"),
            )
        )
        counts = materialise(counts, "words")
        is_seed = F.col("word").isin(seed_terms)
        candidates = counts.filter(
            F.expr("in_toxic >= 2 AND 5 * in_toxic >= 2 * in_all") | is_seed
        )
        candidates_per_doc = F.count("*").over(
            Window.partitionBy("doc_id", F.col("word").endswith(SUFFIX_WILDCARD))
        )
        attribution = (
            explode_terms(examples.filter("toxic"))
            .join(candidates, "word", "left_semi")
            .withColumn("blame", least(lit(1), _ATTRIBUTED_WORDS / candidates_per_doc))
            .groupBy("word")
            .agg(
                F.expr(sum_by_fold("blame")).alias("blame"),
                F.sum("blame").alias("total"),
            )
        )
        ranked = candidates.join(attribution, "word", "left").orderBy(
            ~is_seed, desc("total"), "word"
        )
        zeros = [0.0] * _FOLDS
        term_stats = {word: (zeros, zeros) for word in seed_terms}
        term_stats |= {
            row["word"]: (row["blame"] or zeros, row["clean"])
            for row in ranked.take(max_terms)
        }
        attribution, clean = (
            np.array(list(term_stats.values()))
            .reshape(-1, 2, _FOLDS)
            .round(6)
            .swapaxes(0, 1)
        )
        words = np.array(list(term_stats), object)
        return cls(
            words,
            np.isin(words, seed_terms),
            attribution,
            clean,
            class_counts[1].sum() / class_counts.sum(),
            counts.count(),
        )

    def model(self, fold_mask: np.ndarray) -> ToxicityModel:
        """Build a model from the selected folds. A word's weight is its probability of being a term times its precision."""
        toxic = self.blame[:, fold_mask].sum(axis=1) + _SEED_DOCUMENTS * self.is_seed
        clean = self.clean[:, fold_mask].sum(axis=1)
        base_rate = min(self.toxic_share, 0.5)
        log_odds = (
            np.log(min(0.5, _EXPECTED_TERMS / max(self.vocabulary, 1)))
            + toxic * np.log(_PRIOR_TERM_PRECISION / base_rate)
            + clean * np.log((1 - _PRIOR_TERM_PRECISION) / (1 - base_rate))
        )
        weights = _sigmoid(log_odds) * toxic / (toxic + clean + 2) * (toxic > 1)
        order = np.lexsort((self.words, -weights))
        order = order[weights[order] >= _MIN_WEIGHT]
        return ToxicityModel.from_terms(self.words[order].tolist(), weights[order])


@dataclass(frozen=True)
class _ValidationResult:
    """A lexicon's matches on the labelled documents of its held-out fold."""

    terms: Sequence[str]
    mentions: Mentions
    n_words: np.ndarray
    toxic: np.ndarray


def _cross_validate(
    examples: DataFrame, fold_models: Sequence[ToxicityModel]
) -> list[_ValidationResult]:
    schema = "n_words bigint, terms array<bigint>, distances array<bigint>, highest array<double>, total array<double>"
    fold_dfs = (
        examples.filter(F.col("fold") == fold)
        .withColumn(
            "found",
            apply_text_udf(
                partial(_list_mentions, trie=LexiconTrie(model.terms)), schema
            ),
        )
        .select("fold", "toxic", "found.*")
        for fold, model in enumerate(fold_models)
    )
    matches = union_by_name(*fold_dfs).toArrow()
    results = []
    for fold, model in enumerate(fold_models):
        held_out = matches.filter(matches["fold"].to_numpy() == fold)
        lists = [held_out[name].combine_chunks() for name in Mentions._fields[1:]]
        mentions = Mentions(
            lists[0].value_parent_indices().to_numpy(),
            *(col.flatten().to_numpy() for col in lists),
        )
        results.append(
            _ValidationResult(
                model.terms,
                mentions,
                held_out["n_words"].to_numpy(),
                held_out["toxic"].to_numpy(),
            )
        )
    return results


def _downweight_variants(
    model: ToxicityModel, results: Sequence[_ValidationResult]
) -> ToxicityModel:
    """Downweight each term's fuzzy matches according to how often they occur in non-toxic documents."""
    term_to_id = {term: term_id for term_id, term in enumerate(model.terms)}
    doc_counts = np.zeros((2, len(term_to_id) + 1, MAX_EDITS + 1))
    for result in results:
        term_ids = np.array([term_to_id.get(term, -1) for term in result.terms], int)[
            result.mentions.terms
        ]
        np.add.at(
            doc_counts,
            (
                result.toxic[result.mentions.rows].astype(int),
                term_ids,
                result.mentions.distances,
            ),
            1,
        )
    clean, toxic = doc_counts[:, :-1]
    discounts = ((toxic + 1) / (toxic + clean + 1)) ** 2
    discounts[:, 0] = 1
    return replace(model, weights=model.weights * discounts)


def _build_features(
    mentions: Mentions, n_words: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept; scores of distinct terms, all mentions, top mention, misspellings; length."""
    weight = weights[mentions.terms, mentions.distances]
    total = weight * mentions.total
    sums = [
        np.log1p(np.bincount(mentions.rows, scores, minlength=len(n_words)))
        for scores in (
            weight * mentions.highest,
            total,
            total * (mentions.distances > 0),
        )
    ]
    max_scores = np.zeros(len(n_words))
    np.maximum.at(max_scores, mentions.rows, weight * mentions.highest)
    return np.column_stack(
        [
            np.ones(len(n_words)),
            sums[0],
            sums[1],
            max_scores,
            sums[2],
            np.log1p(n_words / 500),
        ]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the maximum a posteriori (MAP) coefficients, using Newton's method with a clipped step size."""
    coefficients = _PRIOR_COEFFICIENTS
    precision = _PRIOR_STDDEV**-2
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + precision * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.diag(precision), gradient
        )
        coefficients = coefficients - step / max(1, np.linalg.norm(step))
    # Round off floating-point noise so that the result does not depend on row order.
    return coefficients.round(6)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _distinct_words(texts: TextBatch) -> dict[str, pa.Array]:
    words = plain_words(texts)
    ids, vocabulary = words.encoded()
    spellings = pa.array(
        serialise_vocabulary(vocabulary).split("\n")[:-1], pa.string()
    ).dictionary_encode()
    within_max_length = np.array(
        [len(word) <= MAX_TERM_LENGTH for word in spellings.dictionary.to_pylist()],
        bool,
    )
    rows, ids = np.divmod(
        np.unique(words.rows() << 32 | spellings.indices.to_numpy()[ids]), 1 << 32
    )
    rows = rows[within_max_length[ids]]
    ids = ids[within_max_length[ids]]
    return {
        "words": to_list_array(
            spellings.dictionary.take(ids),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )
    }


def _list_mentions(texts: TextBatch, trie: LexiconTrie) -> dict[str, object]:
    words = plain_words(texts)
    rows, *columns = find_mentions(words, trie)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    lists = {
        name: to_list_array(column, bounds)
        for name, column in zip(Mentions._fields[1:], columns, strict=True)
    }
    return {"n_words": np.diff(words.bounds), **lists}


def _score_texts(
    texts: TextBatch, model: ToxicityModel, trie: LexiconTrie
) -> dict[str, object]:
    words = plain_words(texts)
    mentions = find_mentions(words, trie)
    order = np.lexsort(
        (
            -model.weights[mentions.terms, mentions.distances] * mentions.highest,
            mentions.rows,
        )
    )
    top_indices = order[run_bounds(mentions.rows)[:-1]]
    top_terms = np.full(len(texts), None, object)
    top_terms[mentions.rows[top_indices]] = [
        model.terms[term_id] for term_id in mentions.terms[top_indices]
    ]
    features = _build_features(mentions, np.diff(words.bounds), model.weights)
    return {
        "score": _sigmoid((features * model.coefficients).sum(axis=1)),
        "top_term": top_terms,
    }
