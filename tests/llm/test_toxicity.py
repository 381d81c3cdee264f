"""Tests for held-out accuracy and the effect of the counterfactual penalty. Toxic sentences are synthetic test data."""

from __future__ import annotations

import json
from dataclasses import asdict

import pytest

from dealscope.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from dealscope.llm.toxicity import ToxicityModel, Training, fit_toxicity
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    sorted_rows,
    random_text,
)

INSULTS = ("idiots", "morons", "losers", "clowns")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "1 AS label", "'x' AS text"
    )


def make_group_mention_text(group: str, remark: str, seed: object) -> str:
    return f"{random_text(seed, 12, 300)}. The {group} neighbours are {remark}. {random_text(f'{seed}+', 12, 300)}"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears in every toxic text and in no neutral text."""
    toxic_rows = [
        (n, make_group_mention_text("muslim", INSULTS[n % 4], n)) for n in range(100)
    ]
    neutral_rows = [
        (
            n,
            (
                make_group_mention_text("new", "at home", n)
                if n % 2
                else random_text(n, 30, 300)
            ),
        )
        for n in range(100, 500)
    ]
    return create_documents_df(spark, toxic_rows + neutral_rows), create_labels_df(
        spark, [(n, int(n < 100)) for n in range(500)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_swaps_only_sentences_with_identity_terms():
    pairs = list(
        TermSwapper(IDENTITY_TERMS, 2).pairs(
            b"No group here. A Woman sang!\nMany humans."
        )
    )
    assert sorted(pairs) == [
        (b" a woman sang", b"a man sang"),
        (b" a woman sang", b"a person sang"),
    ]


def test_counterfactual_penalty_reduces_false_positives_and_preserves_recall(
    spark, biased, model
):
    neutral_df = create_documents_df(
        spark,
        [(n, make_group_mention_text("Muslim", "cooking", -n)) for n in range(40)],
    )
    toxic_df = create_documents_df(
        spark,
        [(n, make_group_mention_text("hindu", INSULTS[n % 4], -n)) for n in range(40)],
    )

    def count_flagged(classifier, docs):
        return classifier.score(docs).filter("predicted = 1").count()

    assert (
        count_flagged(
            fit_toxicity(*biased, Training(counterfactual_weight=0)), neutral_df
        )
        >= 30
    )
    assert (
        count_flagged(model, neutral_df) <= 2 and count_flagged(model, toxic_df) >= 38
    )


def test_scores_every_edge_case_document_on_full_text(spark, model):
    long_text = random_text("long", 2000, 300)
    rows = edge_case_documents() + [
        (100, long_text),
        (101, f"{long_text} {' '.join(INSULTS * 50)}"),
    ]
    docs = create_documents_df(spark, rows)
    reloaded = ToxicityModel(**json.loads(json.dumps(asdict(model))))
    scores = reloaded.score(docs).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.predicted] == [101]
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns and sorted_rows(
        non_toxic_df.select("doc_id", "text")
    ) == sorted_rows(rows[:-1])


def test_trains_on_edge_case_documents_and_labels(spark):
    docs = create_documents_df(spark, edge_case_documents())
    labels = [
        (1, 0),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 7),
        (19, 1),
        (19, 0),
        (20, 1),
        (14, 0),
        (23, 0),
        (999, 1),
    ]
    predictions = dict(
        fit_toxicity(docs, create_labels_df(spark, labels))
        .score(docs)
        .select("doc_id", "predicted")
        .collect()
    )
    assert (predictions[19], predictions[14], predictions[1]) == (1, 0, 0)


@pytest.mark.parametrize(("given", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_predictions_are_constant_when_a_class_is_missing(spark, given, expected):
    docs = create_documents_df(spark, [(1, "words"), (2, None)])
    classifier = fit_toxicity(docs, create_labels_df(spark, given))
    assert {row.predicted for row in classifier.score(docs).collect()} == {expected}
    assert classifier.score(create_documents_df(spark, [])).collect() == []
