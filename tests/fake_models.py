"""A fake language model for tests."""

from __future__ import annotations

import re
from dataclasses import dataclass

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class ExampleWinRateModel:
    """Responds with the win rate of the prompt's few-shot examples, so tests can verify the prompt's contents."""

    name: str = "example-tally"

    def reply(self, prompt: str) -> str:
        outcomes = re.findall(
            r"^EXAMPLE \d+ — OUTCOME: (WON|LOST)$", prompt, re.MULTILINE
        )
        num_won = outcomes.count("WON")
        num_examples = len(outcomes)
        return f"PROBABILITY: {num_won / num_examples:.2f}\nREASONING: {num_won} of the {num_examples} most similar deals were won."
