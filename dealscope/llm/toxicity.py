"""A toxicity classifier regularised to be insensitive to identity terms.

The model is a logistic regression on the term frequencies of hashed words and word stems. In labelled data, some
identity groups tend to appear mostly in abusive text, so a plain classifier also flags neutral mentions of them. To
reduce this bias, each labelled sentence with an identity term is paired with variants that swap the term, and the loss
penalises the difference in log-odds within each pair (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from dealscope.llm.batches import (
    combine,
    distinct,
    byte_sort_keys,
    offsets_to_segment_ids,
    rebatch_by_bytes,
    batched_text_udf,
)
from dealscope.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from dealscope.llm.tables import DOC_ID, TEXT_BYTES, materialize
from dealscope.llm.words import ALPHANUMERIC, split_words
from dealscope.operators.frames import summarise
from dealscope.session import pickle_module_by_value
from dealscope.sources.scratch import working_space

pickle_module_by_value(__name__)

FEATURE_BITS = 22
STEM_BYTES = (5, 7)
# Feature values are counts per this many words. It is also added to the word count to dampen scores of short texts.
SMOOTHING_WORDS = 50
THRESHOLD = 0.5


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training the toxicity model.

    ``max_labels`` caps the number of labelled ids, sampled by hash, which bounds the size of the label broadcast.
    ``counterfactual_weight`` is the weight of one sentence's swaps relative to one labelled text; 0 disables them.
    """

    max_labels: int = 50_000
    max_features: int = 4096
    ridge: float = 0.03
    iterations: int = 30
    counterfactual_weight: float = 10.0
    swaps_per_sentence: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds coefficients per hashed feature. Holds plain numbers, so ``dataclasses.asdict`` is JSON-serialisable."""

    features: Sequence[int]
    weights: Sequence[float]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) for each input row.

        The score depends only on the text, which is never truncated. Null or empty text scores the same as text
        with no known words.
        """
        scored_df = docs.select(
            expr(DOC_ID).alias("doc_id"), self._probability().alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
        return docs.filter(self._probability() < threshold)

    def _probability(self) -> Column:
        features = np.array(self.features, np.int64)
        weights = np.array(self.weights)
        bias = self.bias

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            rows, columns, values = _selected_features(texts, features)
            log_odds = bias + np.bincount(rows, values * weights[columns], len(texts))
            return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

        return batched_text_udf(predict_toxicity, pa.float64())(expr(TEXT_BYTES))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id or any other value are ignored, and conflicting labels resolve to toxic. A label applies to
    every row with its id. If either class has no examples, the model always predicts the smoothed fraction of toxic
    examples, which is below 0.5 for an empty training set.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduped_labels = summarise(
        valid_labels, f"{DOC_ID} AS doc_id", label="CAST(max(toxic) AS INT)"
    )
    with working_space(docs.sparkSession):
        sampled_labels = materialize(
            deduped_labels.orderBy(xxhash64("doc_id")).limit(config.max_labels),
            "labels",
        )
        texts_df = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT_BYTES} AS text")
        labelled_df = texts_df.join(broadcast(sampled_labels), "doc_id").select(
            "text", "label"
        )
        n_clean, n_toxic = labelled_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        if not n_clean or not n_toxic:
            return ToxicityModel([], [], math.log((n_toxic + 0.5) / (n_clean + 1)))

        features, scales = _select_chi2_features(
            labelled_df, n_clean, n_toxic, config.max_features
        )
        train_df = materialize(
            _build_training_examples(labelled_df, features, scales, config), "examples"
        )
        estimator = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=config.ridge / train_df.selectExpr("sum(weight)").first()[0],
            maxIter=config.iterations,
            tol=1e-4,
        )
        *weights, bias = estimator.fit(train_df).coefficients.toArray().tolist()
    return ToxicityModel(features.tolist(), (weights * scales).tolist(), bias)


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and feature id of each word and stem, and each row's value per occurrence."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    rows = offsets_to_segment_ids(words.offsets)
    lengths = words.ends - words.starts
    prefixes = byte_sort_keys(words.data)[words.starts]
    all_rows, hashes = [rows], [words.hashes()]
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= stem_length)
        all_rows.append(rows[word_indices])
        hashes.append(
            combine(
                prefixes[word_indices] >> np.uint64(64 - 8 * stem_length), stem_length
            )
        )
    features = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return (
        np.concatenate(all_rows),
        features,
        SMOOTHING_WORDS / (np.diff(words.offsets) + SMOOTHING_WORDS),
    )


def _selected_features(
    texts: pa.Array, selected_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, index into the sorted ``selected_ids``, and value of each occurrence of a selected feature."""
    rows, features, values = _hashed_features(texts)
    is_selected = np.zeros(1 << FEATURE_BITS, bool)
    is_selected[selected_ids] = True
    matches = np.flatnonzero(is_selected[features])
    return (
        rows[matches],
        np.searchsorted(selected_ids, features[matches]),
        values[rows[matches]],
    )


def _select_chi2_features(
    labelled_df: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by chi-squared of presence against label, and return them with their scale factors.

    The scale factor is the feature's absolute log frequency ratio between the classes. It lets a rare insult take a
    large weight with little regularisation penalty, and keeps the weights of common words near zero.
    """

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in rebatch_by_bytes(batches, "text"):
            rows, features, _ = _hashed_features(batch["text"])
            rows, features = np.divmod(
                distinct(rows << FEATURE_BITS | features), 1 << FEATURE_BITS
            )
            np.add.at(
                doc_freq.ravel(),
                batch["label"].to_numpy()[rows] << FEATURE_BITS | features,
                np.int32(1),
            )
        seen_ids = np.flatnonzero(doc_freq.any(axis=0))
        yield pa.record_batch(
            {
                "feature": seen_ids,
                "clean": doc_freq[0, seen_ids],
                "toxic": doc_freq[1, seen_ids],
            }
        )

    partial_counts = labelled_df.mapInArrow(
        count_doc_frequencies, "feature long, clean int, toxic int"
    )
    counts = summarise(
        partial_counts, "feature", clean="sum(clean)", toxic="sum(toxic)"
    ).filter("clean + toxic > 1")
    doc_count = col("clean") + col("toxic")
    rate_diff = col("toxic") / n_toxic - col("clean") / n_clean
    chi_squared = rate_diff**2 / doc_count / (n_clean + n_toxic + 1 - doc_count)
    top_features = (
        counts.orderBy(chi_squared.desc(), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    features, clean_counts, toxic_counts = (
        column.to_numpy() for column in top_features.columns
    )
    prior = 2 / (n_clean + n_toxic)
    return features, np.abs(
        np.log((toxic_counts / n_toxic + prior) / (clean_counts / n_clean + prior))
    )


def _build_training_examples(
    labelled_df: DataFrame, features: np.ndarray, scales: np.ndarray, config: Training
) -> DataFrame:
    """Build the training set from the labelled texts, with extra rows that encode the counterfactual penalty.

    The feature difference between a sentence and its counterfactual is emitted once with each label. The two
    log-losses sum to ``2 log(2 cosh(delta / 2))``, a smooth absolute value of the log-odds difference ``delta``.
    """
    term_groups = config.identity_terms if config.counterfactual_weight else ()
    swapper = TermSwapper(term_groups, config.swaps_per_sentence)
    pair_weight = config.counterfactual_weight / (2 * config.swaps_per_sentence)

    def extract_signed_features(
        texts: pa.Array, signs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features times each row's sign. The last column is the bias, which cancels in a difference."""
        rows, columns, values = _selected_features(texts, features)
        rows = np.append(rows, np.arange(len(texts)))
        values = np.append(values * scales[columns], np.ones(len(texts)))
        return (
            rows,
            np.append(columns, np.full(len(texts), len(features))),
            values * signs[rows],
        )

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            # Negating a row and flipping its label leaves its loss unchanged. Do this to the clean rows so that the
            # bias column varies, because Spark ignores constant columns.
            signs = 2.0 * batch["label"].to_numpy() - 1
            yield _regression_rows(
                *extract_signed_features(batch["text"], signs),
                len(features) + 1,
                label=1.0,
                weight=1.0,
            )
            if sentences := _counterfactuals(batch["text"], swapper):
                rows, columns, values = extract_signed_features(
                    pa.array(sentences, pa.binary()),
                    np.resize([1.0, -1.0], len(sentences)),
                )
                for label in (0.0, 1.0):
                    yield _regression_rows(
                        rows // 2,
                        columns,
                        values,
                        len(features) + 1,
                        label,
                        pair_weight,
                    )

    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "double")
        .add("weight", "double")
    )
    return labelled_df.mapInArrow(build_examples, schema)


def _counterfactuals(texts: pa.Array, swapper: TermSwapper) -> list[bytes]:
    """Return the sentences that contain an identity term, each followed by a term-swapped variant."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    is_term = pc.is_in(
        words.strings(), pa.array(list(swapper.replacements), pa.large_binary())
    ).to_numpy(False)
    matching_texts = texts.take(
        distinct(offsets_to_segment_ids(words.offsets)[is_term])
    )
    return [
        sentence
        for text in matching_texts.to_pylist()
        for pair in swapper.pairs(text)
        for sentence in pair
    ]


def _regression_rows(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_cols: int,
    label: float,
    weight: float,
) -> pa.RecordBatch:
    """Build training rows of sparse Spark ML vectors from unordered COO entries, summing duplicate coordinates."""
    flat_indices, inverse = np.unique(rows * n_cols + columns, return_inverse=True)
    n_rows = rows.max() + 1
    offsets = np.searchsorted(flat_indices, np.arange(n_rows + 1) * n_cols).astype(
        np.int32
    )
    vector_fields = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, n_cols, np.int32),
        pa.ListArray.from_arrays(offsets, (flat_indices % n_cols).astype(np.int32)),
        pa.ListArray.from_arrays(offsets, np.bincount(inverse, values)),
    ]
    vectors = pa.StructArray.from_arrays(vector_fields, VectorUDT.sqlType().names)
    return pa.record_batch(
        {
            "features": vectors,
            "label": np.full(n_rows, label),
            "weight": np.full(n_rows, weight),
        }
    )
