import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import pytest

from tests.comparison import to_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_text, words_of
from tillhouse.llm.maxent import MaxEntSettings, train_maxent

SMALL_SETTINGS = MaxEntSettings(
    width=10,
    shared_outputs=16,
    word_contexts=((1,), (3,)),
    head_words=150,
    batch_tokens=64,
)


def generate_markov_text(seed: int, lag: int) -> str:
    """Generate text where each word is usually determined by the one ``lag`` positions earlier."""
    rng = random.Random(seed)
    states = [rng.randrange(30) for _ in range(lag)]
    for _ in range(200):
        states.append(
            (7 * states[-lag] + 1) % 30 if rng.random() < 0.8 else rng.randrange(30)
        )
    return " ".join(f"w{state}" for state in states)


def test_counts_and_base_scores_match_brute_force(spark):
    train_texts = [*(generate_text(seed, 200) for seed in range(10)), *EDGE_CASE_TEXTS]
    texts = [
        *train_texts,
        generate_text(0, 20).upper(),
        generate_text(99, 100_000),
        "Äb unseen",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "another text"), (None, texts[1])]
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    model = train_maxent(make_corpus(spark, train_texts), SMALL_SETTINGS)
    ids, texts = zip(*rows, strict=True)
    scored = model.score(make_corpus(spark, texts, ids)).collect()
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(scored) == len(rows)
    for doc_id, text in rows:
        tokens = [*words_of(text), None]
        row = next(
            row for row in scored if (row.doc_id, row.n_tokens) == (doc_id, len(tokens))
        )
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("lag", [1, 3], ids=["bigram", "skip"])
def test_held_out_text_scores_higher_than_shuffled_text(spark, lag):
    model = train_maxent(
        make_corpus(spark, [generate_markov_text(seed, lag) for seed in range(100)]),
        SMALL_SETTINGS,
    )
    words = generate_markov_text(1000, lag).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    (*_, base_score, score), (*_, shuffled_base_score, shuffled_score) = to_sorted_rows(
        model.score(make_corpus(spark, texts))
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert score > 0.7 * base_score > base_score > shuffled_score


@pytest.mark.parametrize("gap", ["", "so to "], ids=["bigram", "skip"])
def test_distinguishes_words_with_same_suffix_as_context_and_target(spark, gap):
    def format_pair(first: int, second: int) -> str:
        return f"a{first}ing {gap}b{second}ing"

    # These words outnumber both the groups and the head vocabulary, and occur more than the pairs.
    frequent_words = " ".join(f"w{i}" for i in range(200))
    train_texts = [frequent_words] * 60 + [format_pair(i, i) for i in range(20)] * 50
    model = train_maxent(make_corpus(spark, train_texts), SMALL_SETTINGS)
    pairs = list(product(range(20), repeat=2))
    scored = model.score(
        make_corpus(spark, [format_pair(*pair) for pair in pairs])
    ).collect()
    scores = {pairs[row.doc_id]: row.score for row in scored}
    for i, j in combinations(range(20), 2):
        assert scores[i, i] + scores[j, j] > scores[i, j] + scores[j, i] + 1


def test_probabilities_of_all_short_texts_sum_to_nearly_one(spark):
    model = train_maxent(
        make_corpus(spark, ["", "", "a", "b a", "b"] * 200), SMALL_SETTINGS
    )
    texts = [
        " ".join("ab"[int(bit)] for bit in f"{number:b}"[1:])
        for number in range(1, 2**10)
    ]
    total = sum(
        10**row.score for row in model.score(make_corpus(spark, texts)).collect()
    )
    assert 0.98 < total < 1


def test_training_shuffles_weight_pages_instead_of_rows(spark):
    sc = spark.sparkContext
    job_group = "training"
    rng = random.Random(0)
    words = [f"w{i}" for i in range(200)]
    docs = make_corpus(
        spark, [" ".join(rng.choices(words, k=1000)) for _ in range(50)]
    ).coalesce(1)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = train_maxent(docs, SMALL_SETTINGS)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    shuffle_records = sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    assert len(words) < shuffle_records < model.train_tokens / 10


def test_handles_zero_training_rounds_and_empty_input(spark):
    docs = make_corpus(spark, [generate_text(seed, 500) for seed in range(10)])
    for *_, base_score, score in to_sorted_rows(
        train_maxent(docs, replace(SMALL_SETTINGS, rounds=0)).score(docs)
    ):
        assert score == pytest.approx(base_score, rel=1e-3)
    model = train_maxent(make_corpus(spark, []), SMALL_SETTINGS)
    assert [
        row[:4] for row in to_sorted_rows(model.score(make_corpus(spark, ["a b"])))
    ] == [(0, 3, 0, 0.0)]
    assert model.score(make_corpus(spark, [])).isEmpty()
