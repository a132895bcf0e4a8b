"""The insults and group names in this module are nonsense words used as synthetic test data."""

import random
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.factorization import FactorizationMachine, SparseVectors
from quayside.llm.toxicity import (
    TOXICITY_THRESHOLD,
    TrainingConfig,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, collect_dicts, read_stored_rows, collect_tuples


def labels(spark, rows):
    return with_colliding_columns(create_df(spark, "doc_id bigint, toxic int", rows))


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [
        score
        for _, score in sorted(collect_tuples(scored_df.select("doc_id", "toxicity")))
    ]


def test_linear_time_interactions_match_pairwise_sum():
    weights = np.random.default_rng(1).normal(size=(4, 6)).astype(np.float32)
    term_sets = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4], []]
    interactions = [
        sum(weights[1:, a] @ weights[1:, b] for a, b in combinations(terms, 2))
        / max(len(terms), 1)
        for terms in term_sets
    ]
    logits = (
        0.5
        + np.array([0.25 * weights[0, terms].sum() for terms in term_sets])
        + interactions
    )
    features = SparseVectors(
        np.array(sum(term_sets, [])),
        np.full(9, 0.25),
        np.array([len(terms) for terms in term_sets]),
    )
    assert FactorizationMachine(0.5, weights).probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-logits)), abs=1e-5
    )


def test_learns_non_additive_feature_interactions(spark):
    rng = random.Random(1)
    toxic_pairs = [("blarg", "zorns"), ("snurk", "quibs")]
    pairs = [
        (rng.choice(["blarg", "snurk"]), rng.choice(["zorns", "quibs"]))
        for _ in range(1200)
    ]
    texts = [
        f"{insult} {generate_text(doc_id, 8)} {group}"
        for doc_id, (insult, group) in enumerate(pairs)
    ]
    train_labels = labels(
        spark,
        [
            (doc_id, int(pair in toxic_pairs))
            for doc_id, pair in enumerate(pairs[:1000])
        ],
    )
    model = train_toxicity_model(
        documents(spark, enumerate(texts)), train_labels, TrainingConfig(portion=400)
    )
    scores = score_texts(spark, model, texts[1000:])
    is_correct = [
        (score >= TOXICITY_THRESHOLD) == (pair in toxic_pairs)
        for score, pair in zip(scores, pairs[1000:])
    ]
    assert np.mean(is_correct) >= 0.95


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    predictions = [
        row
        for row in collect_dicts(queries.toxicity_scores(spark, data_dir))
        if row["held_out"]
    ]
    outcomes = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in predictions
        if row["doc_id"] in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))


def test_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20) + " BLARG" * (doc_id % 3 == 0))
        for doc_id in range(150)
    ]
    docs = documents(spark, [*rows, *rows[:5], (None, "blarg"), (200, None), (201, "")])
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)]
    model = train_toxicity_model(
        docs,
        labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (200, 0), (999, 1)]),
    )
    null_score, empty_score, clean_score, toxic_score = score_texts(
        spark, model, [None, "", generate_text(500, 20), "ka Blarg!"]
    )
    assert (
        0 < null_score == empty_score < 0.5
        and clean_score < 0.3
        and toxic_score > TOXICITY_THRESHOLD
    )
    no_insult_score, one_insult_score, many_insults_score = score_texts(
        spark, model, ["ka " * 200_000 + "blarg " * count for count in (0, 1, 50)]
    )
    assert no_insult_score < one_insult_score < TOXICITY_THRESHOLD < many_insults_score
    assert score_toxicity(docs, model).count() == 158
    assert_colliding_columns_preserved(score_toxicity(docs, model), "toxicity")


def test_empty_tables(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_texts(spark, model, ["anything"]) == [0.5]
    assert score_texts(spark, model, []) == []
