"""Test language ID and line quality against brute force where possible, else on held-out texts."""

import math
from itertools import product

import numpy as np
import pytest

from tests.comparison import to_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.rows import columns
from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.chain_crf import fit_chain_crf, forward_backward
from tillhouse.llm.language_id import (
    LanguageSettings,
    fit_temperature,
    train_language_model,
)
from tillhouse.llm.quality import QualitySettings, train_quality_model

# Syllables of three synthetic languages.
LANGUAGES = {
    "aa": "ka ki ko ta ti na mu".split(),
    "bb": "sch ung ta ver ö ein ki".split(),
    "cc": "椅 子 机 の は を".split(),
}


def sentences(seed: int, lines: int = 4) -> str:
    return "\n".join(
        f"{generate_text(seed * 100 + line, 15).capitalize()}." for line in range(lines)
    )


def junk(seed: int) -> str:
    """Generate synthetic low-quality text: all caps, navigation menus or keyword stuffing."""
    text = sentences(seed)
    variants = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[1]} " * 50,
    )
    return variants[seed % 3]


@pytest.fixture(scope="module")
def language_model(spark):
    langs = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 5
    texts = [
        generate_text(seed, 20, LANGUAGES[lang]) for seed, lang in enumerate(langs)
    ]
    docs = make_corpus(
        spark, [*texts, None, "12", texts[0]], lang=[*langs, "aa", "bb", None]
    )
    return train_language_model(
        docs, LanguageSettings(max_texts_per_language=60, feature_bits=14)
    )


def test_predicts_language_of_held_out_texts(spark, language_model):
    langs = list(LANGUAGES) * 20
    texts = [
        generate_text(1000 + seed, 6, LANGUAGES[lang]).upper()
        for seed, lang in enumerate(langs)
    ]
    texts[0] = generate_text(0, 200_000, LANGUAGES["aa"])
    predicted = to_sorted_rows(
        language_model.predict(make_corpus(spark, texts, lang=langs[::-1]))
    )
    assert [lang for _, lang, _ in predicted] == langs
    assert all(1 / 3 < score <= 1 for *_, score in predicted)
    assert (
        0 < np.count_nonzero(language_model.weights) < 0.1 * language_model.weights.size
    )


def test_texts_without_letters_are_undetermined(spark, language_model):
    texts = [*EDGE_CASE_TEXTS, "12 ... 🪑"]
    predicted = language_model.predict(
        make_corpus(spark, texts, [None, *[1] * 7])
    ).collect()
    assert [row.lang_pred == "und" for row in predicted] == [True] * 3 + [False] * 4 + [
        True
    ]
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predicted)


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(make_corpus(spark, [], lang=[]))
    assert to_sorted_rows(model.predict(make_corpus(spark, ["text"]))) == [
        (0, "und", 0.0)
    ]
    assert model.predict(make_corpus(spark, [])).isEmpty()


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_forward_backward_matches_brute_force():
    lengths, transition_cost = [3, 0, 1, 6, 2], 1.3
    chains = RaggedArray.of_lengths(
        np.random.default_rng(0).normal(size=12) * 3, np.array(lengths)
    )
    marginals = []
    expected_transitions = 0
    log_partition = 0
    for emissions in np.split(chains.values, chains.bounds[1:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
        transition_counts = np.abs(np.diff(label_sequences)).sum(axis=1)
        weights = np.exp(
            label_sequences @ emissions - transition_cost * transition_counts
        )
        marginals += list(weights @ label_sequences / weights.sum())
        expected_transitions += weights @ transition_counts / weights.sum()
        log_partition += math.log(weights.sum())
    actual_marginals, *totals = forward_backward(chains, transition_cost)
    assert [*actual_marginals, *totals] == pytest.approx(
        [*marginals, expected_transitions, log_partition]
    )


def test_crf_fit_recovers_transition_cost():
    transitions = np.random.default_rng(0).random((1000, 20)) < 1 / (1 + math.e**2)
    labels = (np.cumsum(transitions, axis=1) % 2).ravel().astype(float)
    features = RaggedArray.of_lengths(np.zeros((len(labels), 1)), np.full(1000, 20))
    assert fit_chain_crf(features, labels, np.full(2, 0.01), 50)[1] == pytest.approx(
        2, abs=0.1
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [*map(sentences, range(150)), *map(junk, range(45)), *EDGE_CASE_TEXTS]
    labels = [1] * 150 + [0] * 45 + [0, 0, 1, None, None, None, None]
    labels_df = columns(spark, doc_id=range(len(labels)), quality=labels)
    return train_quality_model(
        make_corpus(spark, texts), labels_df, QualitySettings(max_lines=600)
    )


def test_predicts_quality_of_held_out_texts(spark, quality_model):
    texts = [
        *map(sentences, range(500, 520)),
        sentences(0, 8000),
        *map(junk, range(500, 521)),
    ]
    scores = [
        score
        for _, score in to_sorted_rows(
            quality_model.score(make_corpus(spark, texts)).drop("lines")
        )
    ]
    assert min(scores[:21]) > 0.8 and max(scores[21:]) < 0.2


def test_document_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    text = f"{sentences(600)}\n\n{junk(600)}\n{sentences(601)}"
    row = quality_model.score(make_corpus(spark, [text])).first()
    assert [line.good > 0.5 for line in row.lines] == [True] * 4 + [False] * 4 + [
        True
    ] * 4
    lines = [text.encode()[line.start : line.end] for line in row.lines]
    assert lines == [line for line in text.encode().split(b"\n") if line]
    line_scores = [line.good for line in row.lines]
    assert row.score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_quality_model_handles_edge_cases_and_empty_input(spark, quality_model):
    scored = quality_model.score(
        make_corpus(spark, EDGE_CASE_TEXTS, [None, *[1] * 6])
    ).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in scored) and scored[-1] == scored[-2]
    assert quality_model.score(make_corpus(spark, [])).isEmpty()
    untrained = train_quality_model(
        make_corpus(spark, []), columns(spark, doc_id=[1], quality=[1])
    )
    assert untrained.score(make_corpus(spark, ["text"])).first().score == pytest.approx(
        0.5
    )
