"""Tests for text deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from billwright.llm import deobfuscation, toxicity
from tests.building import make_df, physical_plan, values
from tests.llm import corpus
from tests.llm.corpus import documents, prose

INSULTS = ["idiot", "stupid", "loser", "worthless", "scum"]
LABELS_SCHEMA = "doc_id BIGINT, label INT"
EDGE_CASE_LABELS = [
    (1, 0),
    (2, 0),
    (3, None),
    (None, 1),
    (4, 0),
    (4, 1),
    (5, 0),
    (99, 1),
]


def make_toxic_text(seed, insults):
    return f"{prose(seed, 30)} {', '.join(insults)}. {prose(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            make_toxic_text(n, Random(n).sample(INSULTS, 2))
            if n % 5 == 0
            else f"{prose(n)} a good book"
        )
        for n in range(600)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(500)])
    return toxicity.train_toxicity_model(
        documents(spark, texts), labels, max_examples=400
    )


@pytest.mark.parametrize(
    ("seen", "meant"),
    [
        ("1D10T!", "idiot!"),
        ("$tup1d  w0rthl3ss\nl053r", "stupid worthless loser"),
        ("st*pid", "stupid"),
        ("stuuuuupid worthlesssss", "stupid worthless"),
        ("a good l o s e r, bace", "a good loser, bace"),
        ("a s t u p i d l 0 s 3 r", "a stupid loser"),
        ("i.d.i.o.t s-c-u-m", "idiot scum"),
        ("a Wor thl\ness id iot!", "a worthless idiot!"),
        ("1d 10t", "idiot"),
        ("a stu p1d w0r thl 3ss l0 $er!", "a stupid worthless loser!"),
        ("57 upid worthl 355", "stupid worthless"),
        ("(stu pid) id i\N{CYRILLIC SMALL LETTER O}t", "(stupid) idiot"),
        ("1d10t l0s3r, a g00d b00k 2024", "idiot loser, a good book 2024"),
        (
            "idi\N{CYRILLIC SMALL LETTER O}t l\N{GREEK CAPITAL LETTER OMICRON}s3r",
            "idiot loser",
        ),
        ("sc\N{ZERO WIDTH SPACE}um worth\N{SOFT HYPHEN}less", "scum worthless"),
        ("A good book, 2024: 3 + 4 = 7!", "a good book, 2024: 3 + 4 = 7!"),
        ("ba" + "!" * 200 + "1diot", "ba!idiot"),
        ("", ""),
    ],
)
def test_deobfuscate_restores_words_and_preserves_plain_text(model, seen, meant):
    restored = deobfuscation.deobfuscate(
        pa.array(["b c", seen, "d"]), model.character_model
    )
    assert restored.to_pylist() == ["b c", meant, "d"]


def test_deobfuscate_does_not_merge_plain_words_or_adjacent_texts(model):
    texts = [prose("plain", 5000), "a good book idiot loser", "wor", "thless"]
    assert (
        deobfuscation.deobfuscate(pa.array(texts), model.character_model).to_pylist()
        == texts
    )


def test_deobfuscate_preserves_homoglyphs_in_native_script_words(spark):
    texts = ["роса на сухой траве", "ο καιρός είναι καλός", "a good poca book"]
    costs = deobfuscation.train_character_model(documents(spark, texts * 20))
    assert deobfuscation.deobfuscate(pa.array(texts), costs).to_pylist() == texts


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(cells, candidates):
        total, history = 0.0, 0
        for cell, candidate in zip(cells, candidates, strict=True):
            total += costs[cell, candidate]
            symbol = symbols[cell, candidate]
            if not is_epsilon[cell, candidate] and (history or symbol):
                total += model.character_model[history * 40 + symbol]
                history = (history * 40 + symbol) % 40**3 if symbol else 0
        return total

    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 8, 40)
    symbols = rng.integers(0, 6, (lengths.sum(), 3))
    is_epsilon = rng.random(symbols.shape) < 0.15
    costs = 4 * rng.random(symbols.shape)
    costs[:, 1:][rng.random((len(costs), 2)) < 0.3] = np.inf
    best_path = deobfuscation.viterbi(
        symbols, is_epsilon, costs, lengths, model.character_model
    )
    for cells in np.split(np.arange(len(costs)), np.cumsum(lengths)[:-1]):
        min_cost = min(
            compute_path_cost(cells, path)
            for path in product(range(3), repeat=len(cells))
        )
        assert compute_path_cost(cells, best_path[cells]) == pytest.approx(
            min_cost, abs=1e-3
        )


def reference_viterbi(cells, character_model):
    """Return the minimum path cost of a lattice whose cells list ``(symbol or None, cost)``."""
    paths = {0: 0.0}
    for candidates in cells:
        next_paths = {}
        for (history, total), (symbol, cost) in product(paths.items(), candidates):
            if symbol is not None and (history or symbol):
                cost += float(character_model[history * 40 + symbol])
                history = (history * 40 + symbol) % 40**3 if symbol else 0
            next_paths[history] = min(next_paths.get(history, np.inf), total + cost)
        paths = next_paths
    return min(paths.values())


def test_long_spaced_phrases_decode_unsplit_and_match_reference_viterbi(
    model, monkeypatch
):
    def checked_viterbi(symbols, is_epsilon, costs, lengths, character_model):
        best_path = original_viterbi(
            symbols, is_epsilon, costs, lengths, character_model
        )
        candidates = [
            {
                n: (None if epsilon else symbol, c)
                for n, (symbol, epsilon, c) in enumerate(zip(*cell))
            }
            for cell in zip(symbols.tolist(), is_epsilon.tolist(), costs.tolist())
        ]
        for cells in np.split(np.arange(len(costs)), np.cumsum(lengths)[:-1]):
            feasible = [
                [c for c in candidates[cell].values() if c[1] < np.inf]
                for cell in cells
            ]
            chosen = [[candidates[cell][best_path[cell]]] for cell in cells]
            min_cost, actual_cost = (
                reference_viterbi(lattice, character_model)
                for lattice in (feasible, chosen)
            )
            assert actual_cost == pytest.approx(min_cost, abs=1e-3)
        decoded_lengths.extend(lengths)
        return best_path

    decoded_lengths = []
    original_viterbi = deobfuscation.viterbi
    monkeypatch.setattr(deobfuscation, "viterbi", checked_viterbi)
    monkeypatch.setattr(deobfuscation, "_CELLS_AT_ONCE", 1000)
    phrases = [
        prose(num_words, num_words).replace(" ", "")
        for num_words in (9, 20, 40, 80, 300)
    ]
    spaced = [
        " ".join(phrase.translate(str.maketrans("ioes", "103$"))) for phrase in phrases
    ]
    deobfuscation.deobfuscate(pa.array(spaced), model.character_model)
    assert sorted(decoded_lengths)[-5:] == [len(text) + 1 for text in spaced]


def test_learns_terms_beyond_first_batch(spark):
    insults = [f"{letter}qz" for letter in "abcdefghij"]
    docs = documents(
        spark, (f"{prose(n)} {(insults + [''] * 30)[n % 40]}" for n in range(480))
    )
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 40 < 10)) for n in range(400)])
    model = toxicity.train_toxicity_model(docs, labels, terms_at_once=6)
    flagged = toxicity.score_toxicity(docs, model).filter("score >= 0.5")
    assert values(flagged, "doc_id") == [n for n in range(480) if n % 40 < 10]


def test_character_model_counts_every_document(spark):
    costs = deobfuscation.train_character_model(
        documents(spark, ["a"] * 3 + ["B, b"] * 6 + [None])
    )
    probabilities = np.exp(-costs.astype(float)).reshape(-1, 40)
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-4)
    assert probabilities[0, 1:3] == pytest.approx([0.2, 0.8], abs=0.01)


def test_flags_unseen_obfuscated_insults_without_false_positives(spark, model):
    obfuscators = [
        str,
        lambda word: word.translate(str.maketrans("ioes", "103$")),
        " ".join,
        "_".join,
        lambda word: word[:3] + word[2] * 4 + word[3:],
        lambda word: f"{word[:2]} {word[2:]}",
        "\N{ZERO WIDTH SPACE}".join,
    ]
    toxic = [
        make_toxic_text(1000 + n, map(obfuscators[n % 7], Random(n).sample(INSULTS, 2)))
        for n in range(100)
    ]
    clean = [prose(2000 + n, 5 + 9 * n) for n in range(100)]
    flagged = toxicity.score_toxicity(documents(spark, toxic + clean), model).filter(
        "score >= 0.5"
    )
    assert values(flagged, "doc_id") == list(range(100))
    assert physical_plan(flagged).count("ArrowEvalPython") == 1


def test_flags_insults_combining_word_splits_and_leetspeak(spark, model):
    def obfuscate(word):
        return f"{word[:2]} {word[2:]}".translate(str.maketrans("ioes", "103$"))

    toxic = [
        make_toxic_text(1000 + n, map(obfuscate, Random(n).sample(INSULTS, 2)))
        for n in range(30)
    ]
    clean = [f"{prose(2000 + n)} {n} g00d b00k {prose(-n)}" for n in range(30)]
    flagged = toxicity.score_toxicity(documents(spark, toxic + clean), model).filter(
        "score >= 0.5"
    )
    assert values(flagged, "doc_id") == list(range(30))


def test_learns_words_too_short_to_stem_and_stems_of_unique_words(spark):
    def make_text(n):
        terms = ["qx", "zork" + prose(-n, 3).replace(" ", ""), *[""] * 4]
        return f"{prose(n)} {terms[n % 6]}"

    docs = documents(spark, map(make_text, range(480)))
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 6 < 2)) for n in range(360)])
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    assert values(scored.filter("score >= 0.5"), "doc_id") == [
        n for n in range(480) if n % 6 < 2
    ]


def test_learns_from_term_frequency_when_insult_also_appears_in_clean_text(spark):
    def make_text(n):
        terms = {0: "zork " * 6, 10: "scum scum", 20: "scum scum", 30: "scum scum"}
        return f"{prose(n)} {terms.get(n % 40, 'zork' if n % 10 == 5 else '')}"

    docs = documents(spark, map(make_text, range(400)))
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 10 == 0)) for n in range(320)])
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    assert values(scored.filter("score >= 0.5"), "doc_id") == list(range(0, 400, 10))


def test_scores_edge_case_rows_without_truncation(spark, model):
    toxic_suffix_row = (6, f"{prose('long', 100_000)} {' '.join(INSULTS * 10)}")
    rows = [*corpus.make_edge_case_rows(), toxic_suffix_row, (7, "x1" * 100_000)]
    scored = toxicity.score_toxicity(
        corpus.with_clashing_columns(documents(spark, rows)), model
    )
    corpus.assert_passed_through(scored, "score")
    scores = values(scored, "doc_id", "score")
    assert len(scores) == len(rows)
    assert all(
        0 < score <= 1 and (score >= 0.5) == (doc_id == 6) for doc_id, score in scores
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], []),
        (corpus.make_edge_case_rows(), []),
        (corpus.make_edge_case_rows(), EDGE_CASE_LABELS),
    ],
    ids=["no documents", "no labels", "odd labels"],
)
def test_flags_nothing_with_insufficient_training_data(spark, rows, labels):
    docs = corpus.with_clashing_columns(documents(spark, rows))
    model = toxicity.train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert values(toxicity.score_toxicity(docs, model), "score < 0.5") == [True] * len(
        rows
    )
