"""Expressions for parsing deal predictions from free-text LLM replies."""

from __future__ import annotations

from dealscope.functions.sql import literal

# The two labelled fields that the prompt asks for. The reasoning ends at the next labelled line.
PROBABILITY_PATTERN = r"(?i)PROBABILITY:\s*([0-9]+\.?[0-9]*)"
REASONING_PATTERN = r"(?is)REASONING:\s*(.+?)(?=\n[A-Z]+:|\z)"
WHITESPACE = " \t\n\x0b\f\r"

DEFAULT_PROBABILITY = 0.5
LEAST_CERTAIN, MOST_CERTAIN = 0.01, 0.99


def clamp_probability(probability: str) -> str:
    """Clamp a probability to ``[LEAST_CERTAIN, MOST_CERTAIN]`` so it is never 0 or 1."""
    return f"least(greatest({probability}, {literal(LEAST_CERTAIN)}), {literal(MOST_CERTAIN)})"


def extract_probability_text(reply: str) -> str:
    """Extract the number after the probability label, or an empty string if there is no match."""
    return f"regexp_extract({reply}, {literal(PROBABILITY_PATTERN)})"


def parse_probability(number_text: str) -> str:
    """Parse a numeric string as a clamped probability, treating values above 1 as percentages.

    Percentages are scaled by appending an exponent, since dividing a double could move it across a rounding boundary.
    """
    fraction = f"IF(try_cast({number_text} AS DOUBLE) > 1, concat({number_text}, 'e-2'), {number_text})"
    return clamp_probability(
        f"coalesce(try_cast({fraction} AS DOUBLE), {literal(DEFAULT_PROBABILITY)})"
    )


def extract_reasoning(reply: str) -> str:
    """Extract the reasoning field, falling back to the whole reply, and trim surrounding whitespace."""
    reasoning = f"nullif(regexp_extract({reply}, {literal(REASONING_PATTERN)}), '')"
    return f"btrim(coalesce({reasoning}, {reply}), {literal(WHITESPACE)})"
