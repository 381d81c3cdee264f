"""Tests for the pipeline from deal descriptions to logged LLM predictions. All responses are synthetic."""

from __future__ import annotations

import io
import json
import re
import urllib.request
from datetime import datetime

import numpy as np
import pytest

from dealscope import Models
from dealscope.plans import predictions
from dealscope.queries.statements import statement
from dealscope.retrieval import generation
from dealscope.retrieval.generation import CallPolicy
from tests.support import index_rows_by_key

HEADINGS = re.compile(
    "DEAL SUMMARY.*AGENT PROFILE.*CLIENT PROFILE.*ENGAGEMENT SIGNALS", re.DOTALL
)
NOON = datetime(2024, 12, 31, 12)


@pytest.fixture(scope="module")
def models(spark, awkward):
    loaded_models = Models.open(spark, awkward)
    loaded_models.stored("deal_features")
    loaded_models.stored("described_deals")
    return loaded_models


@pytest.fixture(scope="module")
def deals(models):
    return index_rows_by_key(models.deal_features, "opportunity_id")


@pytest.fixture(scope="module")
def vectors(models):
    """Return the non-zero embeddings with 64 finite values, keyed by deal ID."""
    embeddings = {
        deal_id: np.array(vector or [], float)
        for deal_id, vector in models.raw("deal_embeddings").collect()
    }
    return {
        deal_id: vector
        for deal_id, vector in embeddings.items()
        if np.isfinite(vector).sum() == 64 and vector.any()
    }


def test_llm_responses_are_parsed_leniently(models_of):
    expected = {
        "PROBABILITY: 72\nREASONING: Good fit.\nNote: more": (
            0.72,
            "HIGH",
            "Good fit.",
        ),
        "reasoning:\n Two\nlines \nprobability:0.005": (0.01, "LOW", "Two\nlines"),
        "PROBABILITY: 0.69996": (0.7, "MEDIUM", "PROBABILITY: 0.69996"),
        "PROBABILITY: 12.345% REASONING:": (
            0.1235,
            "LOW",
            "PROBABILITY: 12.345% REASONING:",
        ),
        "PROBABILITY: 1 REASONING: " + "long " * 50_000: (0.99, "HIGH", "long " * 200),
        "filler " * 50_000
        + "PROBABILITY: 0.2 REASONING: At the very end.": (
            0.2,
            "LOW",
            "At the very end.",
        ),
        "  no idea ": (0.5, "MEDIUM", "no idea"),
    }
    request = {"opportunity_id": "D", "requested_at": NOON, "model_name": "m"}
    responses = [
        {**request, "request_id": i, "response_text": text}
        for i, text in enumerate([*expected, None])
    ]
    parsed = index_rows_by_key(
        predictions.parsed_replies(
            models_of(llm_responses=responses * 2).raw("llm_responses")
        ),
        "request_id",
    )
    assert [
        tuple(parsed[request_id].values())[4:7] for request_id in sorted(parsed)
    ] == list(expected.values())
    assert [request_id for request_id, row in parsed.items() if row["is_latest"]] == [
        len(expected) - 1
    ]


def recall(
    neighbours: dict[str, list[str]], vectors: dict, closed_deal_ids: list[str]
) -> float:
    """Return recall@12: the fraction of retrieved neighbours at least as similar as the exact 12th nearest."""
    candidates = np.array([vectors[deal_id] for deal_id in closed_deal_ids])
    hits = []
    for deal_id, neighbour_ids in neighbours.items():
        similarities = (
            np.array([vectors[neighbour_id] for neighbour_id in neighbour_ids])
            @ vectors[deal_id]
        )
        assert (
            len(set(neighbour_ids)) == 12
            and set(neighbour_ids) <= set(closed_deal_ids)
            and (np.diff(similarities) < 1e-6).all()
        )
        hits += list(similarities >= np.sort(candidates @ vectors[deal_id])[-12] - 1e-6)
    return np.mean(hits)


def test_hosted_model_retries_on_connection_error(spark, configure, monkeypatch):
    configure(
        {
            generation.URL_SETTING: "http://models.example/v1/completions",
            generation.NAME_SETTING: "small",
        }
    )
    requests = []

    def succeed_on_third_call(request, timeout):
        requests.append(json.loads(request.data))
        if len(requests) != 3:
            raise ConnectionRefusedError("down")
        return io.BytesIO(b'{"choices": [{"text": "PROBABILITY: 0.6"}]}')

    monkeypatch.setattr(urllib.request, "urlopen", succeed_on_third_call)
    model = generation.configured_model(spark)
    policy = CallPolicy(first_pause_seconds=0)
    assert generation.call_with_retries(model, "Will it close?", policy) == (
        "PROBABILITY: 0.6",
        None,
    )
    assert generation.call_with_retries(model, "Will it close?", policy) == (
        None,
        "ConnectionRefusedError: down",
    )
    assert (
        requests
        == [
            {
                "model": "small",
                "prompt": "Will it close?",
                "temperature": 0.1,
                "max_tokens": 200,
            }
        ]
        * 6
    )
