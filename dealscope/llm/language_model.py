"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are identified by 64-bit
hashes. Every n-gram in the training texts is inserted into the filter. Unigrams use additive smoothing of 0.5, and
each higher-order probability is interpolated with the next lower order::

    P(w | h) = (c(h w) + a(h) P(w | shorter h)) / (c(h) + a(h)),    a(h) = smoothing * c(h) ** 0.75

``a(h)`` estimates the number of distinct tokens that follow ``h``, which grows according to Heaps' law. An n-gram is
never more frequent than its prefix or suffix, which avoids most probes and most of the filter's false positives.

Unigrams are also counted exactly to provide a baseline for the model's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, size
from pyspark.sql.pandas.types import from_arrow_type

from dealscope.llm import bloom
from dealscope.llm.batches import (
    combine,
    concat_texts,
    distinct,
    iter_groups,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_offsets,
    batched_text_udf,
)
from dealscope.llm.bloom import (
    MAX_LEVEL,
    BloomFilter,
    group_by_shard,
    dequantize_levels,
    count_keys,
)
from dealscope.llm.tables import materialize, select_texts, write_table
from dealscope.llm.words import split_words
from dealscope.operators.frames import summarise
from dealscope.operators.joins import lookup_join
from dealscope.session import pickle_module_by_value
from dealscope.sources.files import Location

pickle_module_by_value(__name__)

END_TOKEN = np.uint64(1)
VOCABULARY_GROWTH_EXPONENT = 0.75
BUNDLE_BYTES = 1 << 22
MODEL_TABLES = ("words", "shards")
MODEL_SETTINGS_FILE = "model.json"
SCORES_SCHEMA = pa.struct(
    {
        "n_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "rare_words": pa.list_(pa.int64()),
    }
)

# Takes keys and an upper bound on each key's frequency level, and returns their levels.
Probe = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. Until saved, ``words`` (``key``, ``count``) and the filter's ``shards`` use scratch storage."""

    order: int
    smoothing: float
    train_tokens: int
    vocabulary_size: int
    words: DataFrame
    n_shards: int
    shards: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a new directory. Settings are written last, so a partial write cannot be loaded."""
        target = Location(self.words.sparkSession, path)
        for name in MODEL_TABLES:
            write_table(getattr(self, name), (target / name).uri)
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in MODEL_TABLES
        }
        (target / MODEL_SETTINGS_FILE).create_json(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by :meth:`save`, for example to score a crawl using counts from a trusted corpus."""
        source = Location(spark, path)
        settings = (source / MODEL_SETTINGS_FILE).read_json()
        return cls(
            **settings,
            **{name: spark.read.parquet((source / name).uri) for name in MODEL_TABLES},
        )

    def score(
        self,
        docs: DataFrame,
        broadcast_bytes: int = 1 << 27,
        broadcast_words: int = 1 << 20,
    ) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the
        text's log10 probability under the unigram baseline (``base_score``) and the full model (``score``).

        Up to ``broadcast_words`` of the most frequent words are broadcast, as is the filter if it fits within
        ``broadcast_bytes``. Anything not broadcast is looked up with a join; the scores are the same either way.

        Null or empty text is scored as a single end token. Ids do not affect scores, and duplicate rows are preserved.
        """
        sc = docs.sparkSession.sparkContext
        frequent_words_bc = sc.broadcast(self._frequent_words(broadcast_words))
        order, smoothing = self.order, self.smoothing
        smoothed_total = self.train_tokens + 0.5 * (self.vocabulary_size + 1)

        def score_texts(texts: pa.Array, probe: Probe) -> pa.Array:
            tokens, offsets = _hash_tokens(texts)
            unique_tokens, inverse_indices = np.unique(tokens, return_inverse=True)
            levels = probe(unique_tokens, np.full(len(unique_tokens), MAX_LEVEL))[
                inverse_indices
            ]
            log_probs = np.log10(
                _interpolate_probabilities(
                    tokens, offsets, levels, smoothed_total, probe, order, smoothing
                )
            )
            counts = _lookup_sorted(unique_tokens, *frequent_words_bc.value)[
                inverse_indices
            ]
            scores = (
                np.add.reduceat(terms, offsets[:-1])
                for terms in (np.log10((counts + 0.5) / smoothed_total), log_probs)
            )
            rare_indices = np.flatnonzero(counts == 0)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets),
                tokens[rare_indices].view(np.int64),
            )
            return pa.StructArray.from_arrays(
                [np.diff(offsets), *scores, rare_words], fields=list(SCORES_SCHEMA)
            )

        def score_with_broadcast_filter(texts: pa.Array) -> pa.Array:
            return score_texts(texts, BloomFilter(*filter_bc.value).levels)

        texts_df = select_texts(docs).select("doc_id", "text")
        if (self.shards.selectExpr("sum(size)").first()[0] or 0) <= broadcast_bytes:
            filter_bc = sc.broadcast(
                tuple(bloom.collect_filter(self.shards, self.n_shards))
            )
            scored_df = texts_df.withColumn(
                "scores",
                batched_text_udf(score_with_broadcast_filter, SCORES_SCHEMA)("text"),
            )
        else:
            scored_df = self._scored_at_the_shards(texts_df, score_texts)
        scored_df = scored_df.selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "scores.*"
        )
        scored_df = materialize(
            scored_df.withColumn("n_rare", size("rare_words")), "scores"
        )

        # The baseline treated rare words as out-of-vocabulary. Join corrections onto the scores to avoid shuffling text.
        rare_counts_df = lookup_join(
            scored_df.selectExpr("row", "explode(rare_words) AS key"),
            self.words,
            "key",
            how="inner",
        )
        corrections_df = summarise(
            rare_counts_df, "row", found="count(*)", gain="sum(log10(2 * count + 1))"
        )
        return scored_df.join(corrections_df, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_rare + coalesce(found, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score",
        )

    def _scored_at_the_shards(
        self, texts_df: DataFrame, score_texts: Callable[[pa.Array, Probe], pa.Array]
    ) -> DataFrame:
        """Score texts in bundles, querying the filter shards for a one-byte level per distinct n-gram in each bundle.

        A bundle that spans several input splits sends one request per split, covering rows ``first`` to ``last``.
        """
        order, n_shards = self.order, self.n_shards

        def get_ngram_keys(texts: pa.Array) -> np.ndarray:
            return distinct(
                np.concatenate(
                    [keys for _, keys in _iter_ngrams(*_hash_tokens(texts), order)]
                )
            )

        def assign_bundle_ids(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", BUNDLE_BYTES):
                yield batch.append_column(
                    "bundle", pa.repeat(batch["row"][0], len(batch))
                )

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle in iter_groups(batches, "bundle"):
                row_ids = bundle["row"].to_numpy()
                for start, end in pairwise(
                    run_offsets(row_ids - np.arange(len(row_ids)))
                ):
                    shard_keys = group_by_shard(
                        get_ngram_keys(bundle["text"][start:end]), n_shards
                    )
                    metadata = {
                        "bundle": bundle["bundle"][0],
                        "first": row_ids[start],
                        "last": row_ids[end - 1],
                    }
                    yield pa.record_batch(
                        {
                            name: pa.repeat(metadata[name], len(shard_keys["keys"]))
                            for name in metadata
                        }
                        | shard_keys
                    )

        def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            results = []
            for response in iter_groups(
                responses.sort_by("shard").sort_by("first").to_batches(), "first"
            ):
                request_rows = bundle.filter(
                    (pc.field("row") >= response["first"][0])
                    & (pc.field("row") <= response["last"][0])
                )
                texts = request_rows["text"].combine_chunks()
                probe = partial(
                    _lookup_levels,
                    get_ngram_keys(texts),
                    np.frombuffer(concat_texts(response["levels"])[0], np.uint8),
                )
                results.append(
                    pa.table(
                        {
                            "doc_id": request_rows["doc_id"],
                            "scores": score_texts(texts, probe),
                        }
                    )
                )
            return pa.concat_tables(results)

        indexed_df = texts_df.withColumn("row", monotonically_increasing_id())
        bundles_df = materialize(
            indexed_df.mapInArrow(
                assign_bundle_ids, "doc_id long, text binary, row long, bundle long"
            ),
            "bundles",
        )
        requests_df = bundles_df.mapInArrow(
            build_requests,
            "bundle long, first long, last long, shard int, keys array<long>",
        )
        responses_df = materialize(
            bloom.probe_shards(requests_df, self.shards), "answers"
        )
        schema = f"doc_id long, scores {from_arrow_type(SCORES_SCHEMA).simpleString()}"
        return (
            bundles_df.groupBy("bundle")
            .cogroup(responses_df.groupBy("bundle"))
            .applyInArrow(score_bundle, schema)
        )

    def _frequent_words(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted keys and counts for up to ``limit`` most frequent words, never splitting a frequency level."""
        level_counts = (
            self.words.groupBy(expr("length(bin(count))").alias("level"))
            .count()
            .collect()
        )
        min_count = 1
        for level, n_words in sorted(level_counts, reverse=True):
            if (limit := limit - n_words) < 0:
                min_count = 1 << level
                break
        frequent_words = self.words.where(col("count") >= min_count).toArrow()
        keys = frequent_words["key"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(keys)
        return keys[sort_indices], frequent_words["count"].to_numpy()[sort_indices]


def fit_ngram_model(
    docs: DataFrame, order: int = 2, smoothing: float = 8.0, shard_ngrams: int = 1 << 19
) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens, without pruning rare ones.

    The filter has one shard per ``shard_ngrams`` n-grams in the texts. Counts are pre-aggregated before the shuffle,
    so a very common n-gram sends its shard only one entry per task. Null text is treated as empty, and duplicate rows
    are each counted. A model fitted on no documents has an empty vocabulary and assigns probability 1 to every text.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("the order and the smoothing are positive")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_counts in count_keys(
            (
                _hash_tokens(batch["text"])[0]
                for batch in rebatch_by_bytes(batches, "text")
            ),
            shards=1,
        ):
            yield pa.record_batch(
                {
                    "key": key_counts["keys"].flatten(),
                    "count": key_counts["counts"].flatten(),
                }
            )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = (
            keys
            for batch in rebatch_by_bytes(batches, "text")
            for _, keys in _iter_ngrams(*_hash_tokens(batch["text"]), order)
        )
        return count_keys(ngrams, n_shards)

    texts_df = select_texts(docs).select("text")
    word_counts_df = materialize(
        summarise(
            texts_df.mapInArrow(count_words, "key long, count int"),
            "key",
            count="sum(count)",
        ),
        "words",
    )
    train_tokens, vocabulary_size = word_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_shards = train_tokens * order // shard_ngrams + 1
    shards_df = materialize(
        bloom.build_shards(texts_df.mapInArrow(count_ngrams, bloom.KEY_COUNTS_SCHEMA)),
        "filter",
    )
    return NgramModel(
        order,
        smoothing,
        train_tokens,
        vocabulary_size,
        word_counts_df,
        n_shards,
        shards_df,
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and each text's offset into it."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], END_TOKEN), lengths_to_offsets(
        np.diff(words.offsets) + 1
    )


def _iter_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram end positions and keys for each length from 1 to ``order``. N-grams never cross text boundaries."""
    keys = tokens.copy()
    positions_in_text = np.arange(len(tokens)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    yield np.arange(len(tokens)), tokens
    for length in range(2, order + 1):
        ends = np.flatnonzero(positions_in_text >= length - 1)
        keys[ends] = combine(keys[ends - 1], tokens[ends])
        yield ends, keys[ends]


def _interpolate_probabilities(
    tokens: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    smoothed_total: float,
    probe: Probe,
    order: int,
    smoothing: float,
) -> np.ndarray:
    """Compute each token's probability, starting from its unigram level and interpolating each higher order."""
    probabilities = (dequantize_levels(levels) + 0.5) / smoothed_total
    for ends, keys in islice(_iter_ngrams(tokens, offsets, order), 1, None):
        context_counts = dequantize_levels(levels[ends - 1])
        levels[ends] = probe(keys, np.minimum(levels[ends - 1], levels[ends]))
        backoff_weights = (
            smoothing * np.maximum(context_counts, 1) ** VOCABULARY_GROWTH_EXPONENT
        )
        probabilities[ends] = (
            dequantize_levels(levels[ends]) + backoff_weights * probabilities[ends]
        ) / (context_counts + backoff_weights)
    return np.minimum(probabilities, 1)


def _lookup_sorted(
    wanted: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Binary-search the sorted ``keys`` for each key in ``wanted`` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)


def _lookup_levels(
    keys: np.ndarray, levels: np.ndarray, wanted: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    return np.minimum(_lookup_sorted(wanted, keys, levels), limits)
