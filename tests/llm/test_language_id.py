"""Tests for the CRF against brute-force enumeration, and for language ID on held-out text."""

import itertools
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import collect_rows
from whatif.llm.crf import forward_backward, loss_gradients
from whatif.llm.language_id import (
    TrainingSettings,
    identify_languages,
    filter_by_language,
    label_texts,
    predict_languages,
    train_language_model,
)
from whatif.llm.word_features import split_words

# Three synthetic languages that share the word "both".
LETTERS = {"aa": "abcdeé", "kk": "klmnoe", "ww": "wxyzßж"}
FAST_SETTINGS = TrainingSettings(steps=30)


def generate_text(lang, seed, n_words):
    words = random_words(seed, n_words, LETTERS[lang])
    return " ".join("both" if i % 7 == 3 else word for i, word in enumerate(words))


LABELLED_DOCS = [
    (n, generate_text(lang, n, 60), lang) for n, lang in enumerate([*LETTERS] * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_docs = [
        (None, None, "zz"),
        (100, "12", "zz"),
        (101, generate_text("aa", 0, 9), None),
    ]
    return train_language_model(
        make_documents_df(spark, LABELLED_DOCS + unusable_docs), FAST_SETTINGS
    )


def path_score(emissions, transitions, path):
    return (
        emissions[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
    )


def enumerate_paths(emissions, transitions):
    paths = np.array(list(itertools.product(range(3), repeat=len(emissions))))
    return paths, np.exp([path_score(emissions, transitions, path) for path in paths])


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 0, 5, 3])
    emissions = 2 * rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for chain in filter(len, np.split(emissions, np.cumsum(lengths))):
        paths, weights = enumerate_paths(chain, transitions)
        expected += [np.bincount(labels, weights) / weights.sum() for labels in paths.T]
    assert np.allclose(forward_backward(emissions, transitions, lengths)[0], expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([0, 0, 2, 1, 2])
    parameters = [rng.normal(size=(5, 3)), rng.normal(size=(3, 3))]

    def compute_loss():
        emissions, transitions = parameters
        return sum(
            np.log(enumerate_paths(emissions[chain], transitions)[1].sum())
            - path_score(emissions[chain], transitions, labels[chain])
            for chain in (slice(0, 3), slice(3, 5))
        )

    for values, gradient in zip(
        parameters, loss_gradients(*parameters, np.array([3, 2]), labels)
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_split_words_keeps_letters_with_combining_marks():
    texts = ["Ab1 aB, e\u0301😀中", "", "\u0301 2", "İ"]
    words = split_words(texts)
    assert words.counts.tolist() == [4, 0, 0, 1]
    tokens = [texts[0][start:end] for start, end in zip(words.starts[:4], words.ends)]
    assert tokens == ["Ab", "aB", "e\u0301", "中"]
    assert words.entries[0] == words.entries[1] != words.entries[2]


def test_detects_language_switches_and_labels_shared_words_by_context(model):
    first = generate_text("aa", 900, 30)
    second = generate_text("ww", 901, 13)
    [prediction] = label_texts(model, [f"{first}, {second}!"]).to_pylist()
    assert prediction["spans"] == [
        {"start": 0, "end": len(first), "lang": "aa"},
        {"start": len(first) + 2, "end": len(first) + 2 + len(second), "lang": "ww"},
    ]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "aa",
        pytest.approx(30 / 43, abs=0.02),
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_case_documents(spark, model):
    bilingual_text = (
        f"{generate_text('aa', 1, 10_000)} {generate_text('kk', 2, 20_000)}"
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "1 + 2 😀"),
        (4, bilingual_text),
        *[(None, "WXYZ", "aa")] * 2,
    ]
    docs = with_clashing_columns(make_documents_df(spark, edge_cases))
    actual = identify_languages(docs.orderBy("doc_id"), model)
    assert model.languages == ["aa", "kk", "ww"]
    assert [lang for (lang,) in collect_rows(actual, "lang_pred")] == [
        "ww",
        "ww",
        "und",
        "und",
        "und",
        "kk",
    ]
    assert (
        collect_rows(actual.filter("doc_id < 4"), "score", "spans", "key")
        == [(0.0, [], "own key")] * 3
    )
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_language_filter_drops_rejected_documents(spark, model):
    multilingual_text = " ".join(generate_text(lang, 5, 20) for lang in LETTERS)
    texts = [
        generate_text("aa", 7, 9),
        generate_text("kk", 8, 9),
        multilingual_text,
        "404",
        None,
    ]
    docs = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    assert sorted(collect_rows(filter_by_language(docs, model))) == sorted(
        collect_rows(docs.filter("doc_id < 2"))
    )
    assert collect_rows(filter_by_language(docs, model, wanted=["kk"]), "doc_id") == [
        (1,)
    ]

    untrained_model = train_language_model(docs)
    assert set(
        collect_rows(identify_languages(docs, untrained_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert filter_by_language(docs, untrained_model).count() == 3


def test_training_ignores_row_order_partitioning_and_duplicates(spark, model):
    retrained = train_language_model(
        make_documents_df(spark, LABELLED_DOCS[::-1] * 2).repartition(7), FAST_SETTINGS
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_held_out_accuracy(spark, medium):
    true_labels = dict(read_parquet_rows(medium, "documents", "doc_id", "lang"))
    predictions = collect_rows(
        predict_languages(spark, medium), "doc_id", "held_out", "lang_pred", "score"
    )
    assert len(predictions) == len(true_labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
