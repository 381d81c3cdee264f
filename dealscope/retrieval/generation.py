"""Send prompts to an LLM from Spark executors."""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.sql import literal
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

URL_SETTING = "spark.dealscope.languageModel.url"
NAME_SETTING = "spark.dealscope.languageModel.name"


class LanguageModel(Protocol):
    """LLM client interface. Implementations are serialised to Spark tasks and must be thread-safe."""

    name: str

    def reply(self, prompt: str) -> str: ...


@dataclass(frozen=True)
class HostedModel:
    """HTTP client for a model served through the standard text completions API."""

    url: str
    name: str
    temperature: float = 0.1
    max_tokens: int = 200
    timeout_seconds: float = 120.0

    def reply(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "prompt": prompt,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["text"]


@dataclass(frozen=True)
class CallPolicy:
    """Per-task concurrency and retry settings for LLM calls."""

    concurrent_calls: int = 4
    attempts: int = 3
    first_pause_seconds: float = 1.0


def configured_model(spark: SparkSession) -> LanguageModel:
    """Create the hosted model client from the Spark config. Raise ``ValueError`` if the URL or name is missing."""
    url, name = (spark.conf.get(key, None) for key in (URL_SETTING, NAME_SETTING))
    if not (url and name):
        raise ValueError(
            f"no language model is configured; set {URL_SETTING} and {NAME_SETTING}"
        )
    return HostedModel(url, name)


def generate_replies(
    prompts: DataFrame,
    model: LanguageModel,
    requested_at: datetime,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Call the LLM and return one response or error row per prompt, using the response log schema.

    A failed call never fails the job. Write the result before reusing it, or recomputation will repeat the calls.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.concurrent_calls) as pool:
            for batch in batches:
                results = list(
                    pool.map(
                        lambda prompt: call_with_retries(model, prompt, policy),
                        batch["prompt"].to_pylist(),
                    )
                )
                yield pa.record_batch(
                    {
                        "opportunity_id": batch["opportunity_id"],
                        "response_text": pa.array(
                            [response for response, _ in results], pa.string()
                        ),
                        "error_text": pa.array(
                            [error for _, error in results], pa.string()
                        ),
                    }
                )

    responses = prompts.select("opportunity_id", "prompt").mapInArrow(
        process_batches,
        "opportunity_id string, response_text string, error_text string",
    )
    return responses.selectExpr(
        f"shiftrightunsigned(xxhash64(opportunity_id, {literal(requested_at)}), 1) AS request_id",
        "opportunity_id",
        f"{literal(requested_at)} AS requested_at",
        f"{literal(model.name)} AS model_name",
        "response_text",
        "error_text",
    )


def call_with_retries(
    model: LanguageModel, prompt: str, policy: CallPolicy
) -> tuple[str | None, str | None]:
    """Call the LLM and return ``(response, error)``. Only I/O errors are retried, with exponential backoff."""
    attempt = 0
    while True:
        try:
            return model.reply(prompt), None
        except Exception as error:
            attempt += 1
            if attempt >= policy.attempts or not isinstance(error, OSError):
                return None, f"{type(error).__name__}: {error}"
        time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
