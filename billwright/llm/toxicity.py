"""Score documents for toxicity after reversing obfuscation used to evade word filters.

Texts are normalized by :mod:`billwright.llm.deobfuscation`. Words and stems that are strongly
overrepresented in toxic examples form a lexicon of features for a logistic regression model.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.llm.batches import (
    to_list_array,
    expand_ranges,
    map_texts,
    split_tokens,
    iter_text_slices,
)
from billwright.llm.deobfuscation import (
    deobfuscate,
    deobfuscated_text,
    train_character_model,
)
from billwright.llm.frames import checkpoint, pack_rows, unpack_rows
from billwright.llm.learning import (
    fit_nonnegative_logistic,
    sample_labelled_rows,
    sigmoid,
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Log-likelihood ratio above which a term is considered significant.
_MIN_EVIDENCE = 3.5
# Document frequencies (all examples, toxic examples) for terms used at least once and repeatedly.
_TERM_COUNTS = ("having_it", "toxic_having_it", "repeating_it", "toxic_repeating_it")


class ToxicityModel(NamedTuple):
    """Model parameters for scoring. A term is a stem, or a whole word followed by a space."""

    character_model: np.ndarray
    terms: pa.Array
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    terms_at_once: int = 4096,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). The classifier is trained on a sample of
    at most ``max_examples`` documents. An active-set method keeps every lexicon term eligible: the
    model is fitted on ``terms_at_once`` terms, then refitted with the candidates whose gradient,
    aggregated in Spark, exceeds their penalty, until none qualify.

    Null labels and labels with no matching document are ignored. Ids are deduplicated, and an id
    is toxic if any of its labels is. Without toxic examples, the model classifies nothing as toxic.
    """
    character_model = train_character_model(docs)
    examples = checkpoint(
        sample_labelled_rows(
            docs.select("doc_id", "text"), labels, max_examples
        ).withColumn("text", deobfuscated_text(docs.sparkSession, character_model))
    )
    lexicon = _build_lexicon(examples)
    terms = lexicon[:terms_at_once]
    candidates = lexicon[terms_at_once:]
    while True:
        model = ToxicityModel(character_model, *_fit_classifier(examples, terms))
        gains = _candidate_gains(examples, model, candidates) - _term_penalties(
            candidates
        )
        selected = np.argsort(-gains, kind="stable")[
            : min(terms_at_once, (gains > 0).sum())
        ]
        if not len(selected):
            return model
        terms = pa.concat_arrays([model.terms, candidates.take(selected)])
        candidates = candidates.take(np.delete(np.arange(len(candidates)), selected))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full ``text`` is toxic.

    The score depends only on the text, so identical texts score the same regardless of other
    columns. Null or empty text gets the lowest possible score. Empty input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        character_model, *classifier = model_bc.value
        return pa.array(
            _predict_probabilities(deobfuscate(texts, character_model), *classifier)
        )

    return unpack_rows(
        pack_rows(docs, map_texts(score_texts, "DOUBLE").alias("score")), "score"
    )


def _fit_classifier(
    examples: DataFrame, terms: pa.Array
) -> tuple[pa.Array, np.ndarray, float]:
    """Fit the classifier and return the terms with positive weight, their weights and the bias."""

    def featurize(texts: pa.Array) -> pa.Array:
        text_idx, term_idx, values = _extract_features(texts, terms)
        sort_idx = np.lexsort((term_idx, text_idx))
        pairs = pa.StructArray.from_arrays([term_idx, values], ["term", "value"])
        return to_list_array(pairs.take(sort_idx), text_idx[sort_idx], len(texts))

    features = map_texts(featurize, "ARRAY<STRUCT<term: BIGINT, value: DOUBLE>>")
    table = (
        examples.select("doc_id", "label", features.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = table["found"].combine_chunks()
    entries = tuple(
        map(np.asarray, [pc.list_parent_indices(vectors), *vectors.flatten().flatten()])
    )
    # Add a negative example with no features so that empty text is learned as non-toxic.
    labels = np.append(table["label"].to_numpy(), 0)
    weights, bias = fit_nonnegative_logistic(
        entries, labels, _term_penalties(terms), 0.02
    )
    return terms.filter(weights > 0), weights[weights > 0], bias


def _term_penalties(terms: pa.Array) -> np.ndarray:
    """Return each term's penalty, higher for short stems as they match more non-toxic words."""
    return np.interp(pc.utf8_length(terms).to_numpy(), [3, 4, 5], [0.25, 0.15, 0.1])


def _candidate_gains(
    examples: DataFrame, model: ToxicityModel, candidates: pa.Array
) -> np.ndarray:
    """Return the negative gradient of the loss with respect to each candidate term's weight."""
    gains = np.zeros(len(candidates))
    if not len(candidates):
        return gains
    params_bc = examples.sparkSession.sparkContext.broadcast((*model[1:], candidates))

    def sum_partition_gains(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms, weights, bias, candidate_terms = params_bc.value
        sums = np.zeros(len(candidate_terms))
        for batch in batches:
            texts = batch["text"]
            residuals = batch["label"].to_numpy() - _predict_probabilities(
                texts, terms, weights, bias
            )
            text_idx, term_idx, values = _extract_features(texts, candidate_terms)
            sums += np.bincount(
                term_idx, values * residuals[text_idx], len(candidate_terms)
            )
        yield pa.record_batch({"term": np.arange(len(candidate_terms)), "pull": sums})

    partials = examples.select("label", "text").mapInArrow(
        sum_partition_gains, "term BIGINT, pull DOUBLE"
    )
    totals = (
        partials.groupBy("term")
        .agg(*aliased_columns(pull="round(sum(pull), 9)"))
        .toArrow()
    )
    gains[totals["term"].to_numpy()] = totals["pull"].to_numpy()
    return gains


def _predict_probabilities(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, bias: float
) -> np.ndarray:
    text_idx, term_idx, values = _extract_features(texts, terms)
    return sigmoid(bias + np.bincount(text_idx, weights[term_idx] * values, len(texts)))


def _build_lexicon(examples: DataFrame) -> pa.Array:
    """Return the terms whose toxic rate is significantly above the base rate, strongest first.

    Many predictive terms also appear incidentally in non-toxic texts, so the examples that repeat
    a term are also tested separately.
    """
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0

    def build_llr_expr(total: str, toxic: str) -> str:
        summand = f"IF({{0}} > 0, {{0}} * ln({{0}} / ({total} * {{1}}D)), 0)".format
        llr = f"{summand(toxic, base_rate)} + {summand(f'({total} - {toxic})', 1 - base_rate)}"
        return f"IF({toxic} > {total} * {base_rate}D, {llr}, 0)"

    max_llr = f"greatest({build_llr_expr(*_TERM_COUNTS[:2])}, {build_llr_expr(*_TERM_COUNTS[2:])})"
    significant_terms = (
        examples.select("label", "text")
        .mapInArrow(
            _count_terms, f"term STRING, {' BIGINT, '.join(_TERM_COUNTS)} BIGINT"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_COUNTS))
        .select("term", *aliased_columns(evidence=max_llr))
        .filter(f"evidence > {_MIN_EVIDENCE}")
    )
    if not 0 < base_rate < 1:
        return pa.array([], pa.string())
    ranked = significant_terms.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return ranked["term"].combine_chunks()


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``_TERM_COUNTS`` per term for each slice of examples."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            slice_labels = labels[: len(texts)]
            labels = labels[len(texts) :]
            words, word_ids, text_ids = _words(texts)
            for forms in _iter_term_forms(words):
                terms = forms.dictionary_encode()
                term_ids = terms.indices.fill_null(-1).to_numpy()
                text_idx, term_idx, freqs = _count_text_term_pairs(
                    text_ids, term_ids[word_ids], len(terms.dictionary)
                )
                is_toxic = slice_labels[text_idx] == 1
                counts = (
                    np.bincount(term_idx[mask], minlength=len(terms.dictionary))
                    for mask in (freqs > 0, is_toxic, freqs > 1, is_toxic & (freqs > 1))
                )
                yield pa.record_batch(
                    [terms.dictionary, *counts], ["term", *_TERM_COUNTS]
                )


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, term index, value) features, normalized by text length."""
    words, word_ids, text_ids = _words(texts)
    pair_counts = [
        _count_text_term_pairs(
            text_ids,
            pc.index_in(forms, terms).fill_null(-1).to_numpy()[word_ids],
            len(terms),
        )
        for forms in _iter_term_forms(words)
    ]
    text_idx, term_idx, freqs = map(np.concatenate, zip(*pair_counts, strict=True))
    lengths = np.bincount(text_ids, minlength=len(texts))
    return (
        text_idx,
        term_idx,
        np.log1p(freqs * np.sqrt(400 / (lengths[text_idx] + 100))),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like ``split_tokens``, but for runs of letters. The vocabulary may contain duplicates."""
    tokens, token_ids, text_ids = split_tokens(texts)
    non_alpha = pc.invert(pc.utf8_is_alpha(tokens))
    cleaned = pc.ascii_trim(
        pc.replace_substring_regex(tokens.filter(non_alpha), r"\PL+", " "), " "
    )
    word_lists = pc.ascii_split_whitespace(
        pc.replace_with_mask(tokens, non_alpha, cleaned)
    )
    words = word_lists.flatten()
    parent_idx = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.bincount(parent_idx[non_empty], minlength=len(tokens))
    token_pos, word_ids = expand_ranges(
        (np.cumsum(counts) - counts)[token_ids], counts[token_ids]
    )
    return words.filter(non_empty).cast(pa.string()), word_ids, text_ids[token_pos]


def _iter_term_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield whole-word terms, then stems of each length (null where the word is too short)."""
    yield pc.binary_join_element_wise(words, " ", "")
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_text_term_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text, term) pairs and their counts, ignoring term id -1."""
    pairs, counts = np.unique(
        text_ids[term_ids >= 0] * n_terms + term_ids[term_ids >= 0], return_counts=True
    )
    return *np.divmod(pairs, max(n_terms, 1)), counts
