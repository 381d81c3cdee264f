"""Expressions that bucket numeric values into bands, grades and status colours for sales reports."""

from __future__ import annotations

from collections.abc import Sequence

from dealscope.functions.sql import case_when, literal

# Minimum win probabilities for the HIGH and MEDIUM bands.
HIGH_THRESHOLD = 0.70
MEDIUM_THRESHOLD = 0.40

# Inclusive amber ranges; lower values are red and higher values are green.
RATE_AMBER_RANGE = (0.35, 0.60)
COVERAGE_AMBER_RANGE = (2.0, 4.0)


def probability_band(probability: str) -> str:
    """Bucket a win probability into HIGH, MEDIUM or LOW."""
    bands = ((HIGH_THRESHOLD, "HIGH"), (MEDIUM_THRESHOLD, "MEDIUM"), (0.0, "LOW"))
    return case_when(
        (f"{probability} >= {literal(threshold)}", name) for threshold, name in bands
    )


def traffic_light(value: str, amber_range: tuple[float, float]) -> str:
    """Classify a value as red, amber or green; null input returns null."""
    low, high = map(literal, amber_range)
    return case_when(
        [
            (f"{value} < {low}", "red"),
            (f"{value} <= {high}", "amber"),
            (f"{value} > {high}", "green"),
        ]
    )


def grade(value: str, operator: str, thresholds: Sequence[float]) -> str:
    """Return the 1-based position of the first threshold ``value`` meets, or ``len(thresholds) + 1`` if none."""
    cases = (
        (f"{value} {operator} {literal(threshold)}", position)
        for position, threshold in enumerate(thresholds, 1)
    )
    return case_when(cases, len(thresholds) + 1)
