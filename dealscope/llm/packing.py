"""Pack documents into training sequences that each contain a configured mixture of sources.

Documents are shuffled, tokenized once and assigned to one queue per source. Deficit round-robin over the queues
fills consecutive windows. The schedule is split into ranges of windows (*stretches*) whose initial deficits can be
computed from the queue sizes (see :mod:`dealscope.llm.mixture`). Each stretch is therefore packed independently from
only its own tokens, and a source that dominates the corpus is distributed across all tasks.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from dealscope.llm.batches import rebatch_by_bytes
from dealscope.llm.mixture import Mixture
from dealscope.llm.tables import DOC_ID, materialize
from dealscope.llm.tokens import ENCODING_BATCH_BYTES, Encoder, default_tokenizer_path
from dealscope.operators.frames import create_empty_df, summarise
from dealscope.operators.ordering import running_totals
from dealscope.session import pickle_module_by_value
from dealscope.sources.files import Location

pickle_module_by_value(__name__)

WEIGHT_RESOLUTION = 10**12
QUEUED_DOCUMENT_SCHEMA = (
    "doc_id long, source string, queue long, place long, doc_tokens long"
)
PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class Packing:
    """Settings for sequence layout and source mixing.

    ``weights`` maps sources to proportions. The key None covers all unlisted sources, including the null source;
    without that key, they are packed last. Without weights, each source is weighted by its share of the corpus: the
    ``max_queues`` sources with the most documents each get a dedicated queue, and all others share one.
    """

    window: int = 2048
    end_id: int = 1
    weights: Mapping[str | None, float] | None = None
    max_queues: int = 128
    windows_per_stretch: int = 64


def pack_documents(
    docs: DataFrame, config: Packing = Packing(), tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``, ``source``), append the EOS token and split them into sequence pieces.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian uint32. Every token belongs to exactly
    one piece, and only the last sequence can be short. The result does not depend on how the input is partitioned.

    A null text is treated as empty and yields only the EOS token. Every row is packed, including duplicates and rows
    with a null id. Invalid UTF-8 is replaced with U+FFFD. Empty input returns an empty result.
    """
    if config.window < 1 or any(
        weight < 0 for weight in (config.weights or {}).values()
    ):
        raise ValueError(
            "a window holds at least one token, and weights are not negative"
        )
    spark = docs.sparkSession
    tokenizer_json = json.dumps(
        Location(spark, tokenizer_path or default_tokenizer_path()).read_json()
    )
    max_token_id = max(
        config.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = np.min_scalar_type(max_token_id)

    cleaned = docs.selectExpr(
        f"{DOC_ID} AS doc_id",
        "CAST(source AS STRING) AS source",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    sources = _queued_sources(cleaned, config)
    tokenized = materialize(
        _tokenize_documents(cleaned, sources, tokenizer_json, config.end_id, id_type),
        "tokens",
    )

    task_sizes = materialize(
        summarise(tokenized, "queue", "task", tokens="sum(doc_tokens)"), "sizes"
    )
    sizes = dict(summarise(task_sizes, "queue", tokens="sum(tokens)").collect())
    if not sizes:
        return create_empty_df(spark, from_arrow_schema(PIECES_SCHEMA).toDDL())
    mixture = _build_mixture(
        [sizes.get(queue, 0) for queue in range(len(sources) + 1)],
        [*sources, None],
        config.weights,
    )

    task_ends = running_totals(task_sizes, ["task"], by=["queue"], task_end="tokens")
    task_starts = materialize(
        task_ends.selectExpr("queue", "task", "task_end - tokens AS task_start"),
        "starts",
    )
    queued = tokenized.join(task_starts, ["queue", "task"]).withColumn(
        "place", col("place") + col("task_start")
    )
    return _schedule_windows(
        _split_documents(queued, mixture, config, id_type), mixture, config, id_type
    )


def assemble_sequences(
    pieces: DataFrame, window: int = Packing.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces`` (``offset``, ``length``, ``doc_id``).
    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, length, doc_id, ids)))"
    sequences = summarise(
        pieces, "sequence_id", n_tokens="sum(length)", pieces=sorted_pieces_expr
    )
    pad_length_expr = (
        f"if(bit_count(n_tokens) = 1, 0, {window} - CAST(n_tokens AS INT))"
    )
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)), {padding_expr}) AS ids",
        "transform(pieces, piece -> struct(piece.offset, piece.length, piece.doc_id)) AS pieces",
    )


def _queued_sources(docs: DataFrame, config: Packing) -> list[str]:
    if config.weights is not None:
        return sorted(source for source in config.weights if source is not None)
    source_counts = (
        docs.where("source IS NOT NULL")
        .groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
    )
    return sorted(row.source for row in source_counts.take(config.max_queues))


def _build_mixture(
    sizes: list[int],
    sources: list[str | None],
    weights: Mapping[str | None, float] | None,
) -> Mixture:
    if weights is None:
        return Mixture(sizes, [max(1, size) for size in sizes])
    scale = WEIGHT_RESOLUTION / (sum(weights.values()) or 1)
    return Mixture(
        sizes, [max(1, round(weights.get(source, 0) * scale)) for source in sources]
    )


def _tokenize_documents(
    docs: DataFrame,
    sources: list[str],
    tokenizer_json: str,
    end_id: int,
    id_type: np.dtype,
) -> DataFrame:
    """Return each document's token ``ids``, ``queue`` and token offset (``place``) within that queue and ``task``.

    Rows are range-partitioned by their hash, which shuffles the corpus in a reproducible order.
    """
    # Workers cache broadcast values across tasks, so each worker loads the vocabulary only once.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    queue_by_source = dict(map(reversed, enumerate(sources)))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        queue_sizes = [0] * (len(queue_by_source) + 1)
        for batch in rebatch_by_bytes(batches, "text", ENCODING_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids, lengths = (
                np.insert(ids, offsets[1:], end_id).astype(id_type),
                np.diff(offsets) + 1,
            )
            queues = [
                queue_by_source.get(source, len(queue_by_source))
                for source in batch["source"].to_pylist()
            ]
            queue_offsets = []
            for queue, length in zip(queues, lengths.tolist()):
                queue_offsets.append(queue_sizes[queue])
                queue_sizes[queue] += length
            yield pa.record_batch(
                {name: batch[name] for name in ("task", "doc_id", "source")}
                | {"queue": queues, "place": queue_offsets, "doc_tokens": lengths}
                | {
                    "ids": [
                        token_ids.tobytes()
                        for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
                    ]
                }
            )

    sort_keys = ["draw", "doc_id", "source"]
    shuffled = docs.withColumn(
        "draw", xxhash64("doc_id", "source", "text")
    ).repartitionByRange(*sort_keys)
    with_partition_id = shuffled.sortWithinPartitions(*sort_keys).withColumn(
        "task", spark_partition_id()
    )
    return with_partition_id.mapInArrow(
        tokenize, f"task int, {QUEUED_DOCUMENT_SCHEMA}, ids binary"
    )


def _split_documents(
    queued: DataFrame, mixture: Mixture, config: Packing, id_type: np.dtype
) -> DataFrame:
    """Split each document's token ids at the stretch boundaries of its queue."""
    stretch_tokens = config.window * config.windows_per_stretch
    stretches = range(-(-mixture.total // stretch_tokens))

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_end_offsets = lru_cache(4096)(
            lambda stretch: mixture.served((stretch + 1) * stretch_tokens)
        )
        for batch in rebatch_by_bytes(batches, "ids"):
            chunks = []
            for row, doc in enumerate(
                batch.select(["queue", "place", "doc_tokens", "ids"]).to_pylist()
            ):
                ids, start = np.frombuffer(doc["ids"], id_type), 0
                while start < len(ids):
                    stretch = bisect_right(
                        stretches,
                        doc["place"] + start,
                        key=lambda i: get_end_offsets(i)[doc["queue"]],
                    )
                    end = get_end_offsets(stretch)[doc["queue"]] - doc["place"]
                    chunks.append((row, stretch, start, ids[start:end].tobytes()))
                    start = end
            rows, *columns = map(list, zip(*chunks))
            yield pa.record_batch(
                {
                    name: batch[name].take(rows)
                    for name in ("doc_id", "source", "queue", "place", "doc_tokens")
                }
                | dict(zip(("stretch", "start", "ids"), columns))
            )

    return queued.mapInArrow(
        split_batches, f"{QUEUED_DOCUMENT_SCHEMA}, stretch long, start long, ids binary"
    )


def _schedule_windows(
    chunks: DataFrame, mixture: Mixture, config: Packing, id_type: np.dtype
) -> DataFrame:
    window = config.window
    n_windows = config.windows_per_stretch

    def pack_windows(stretch: pa.Table) -> pa.Table:
        queues: list[deque[dict]] = [deque() for _ in mixture.sizes]
        for chunk in stretch.sort_by("place").to_pylist():
            queues[chunk["queue"]].append(
                chunk | {"ids": np.frombuffer(chunk["ids"], id_type).astype("<u4")}
            )
        first_id = stretch["stretch"][0].as_py() * n_windows
        pieces = []
        for sequence_id, allocations in enumerate(
            mixture.rounds(first_id * window, (first_id + n_windows) * window, window),
            first_id,
        ):
            offset = 0
            for queue, allocation in zip(queues, allocations):
                for head, start, ids in _dequeue_tokens(queue, allocation):
                    metadata = (
                        head["doc_id"],
                        head["source"],
                        start,
                        len(ids),
                        head["doc_tokens"],
                    )
                    pieces.append((*metadata, sequence_id, offset, ids.tobytes()))
                    offset += len(ids)
        return pa.table(list(map(list, zip(*pieces))), schema=PIECES_SCHEMA)

    return chunks.groupBy("stretch").applyInArrow(
        pack_windows, from_arrow_schema(PIECES_SCHEMA)
    )


def _dequeue_tokens(
    queue: deque[dict], n_tokens: int
) -> Iterator[tuple[dict, int, np.ndarray]]:
    """Dequeue ``n_tokens`` tokens, yielding the queue entry, start offset and token ids for each document."""
    while n_tokens:
        head = queue[0]
        token_ids, head["ids"] = head["ids"][:n_tokens], head["ids"][n_tokens:]
        yield head, head["start"], token_ids
        head["start"] += len(token_ids)
        n_tokens -= len(token_ids)
        if not len(head["ids"]):
            queue.popleft()
