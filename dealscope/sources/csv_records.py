"""Parallel record boundary detection for CSV files with multiline fields.

A quote opens a quoted field only at the start of the field; anywhere else it is an ordinary character. A task
therefore only needs to know whether its split starts inside a quoted field. The first pass computes each split's
final quote state for both possible initial states. Those two bits per split determine every split's initial state,
and the second pass assembles lines into records locally. Only records that span a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from dealscope.functions.sql import is_in
from dealscope.operators.frames import summarise
from dealscope.session import pickle_module_by_value
from dealscope.sources.files import Location

pickle_module_by_value(__name__)

# A longer record fails the read, since it most likely comes from a stray opening quote.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_TEXT = '(?:[^"]|"")*'
_PLAIN_TEXT = '(?:[^",][^,]*)?'
_UNCLOSED_FIELD_PATTERN = f'(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT},)*"{_QUOTED_TEXT}'
# Match a line that ends inside a quoted field. The first pattern assumes it starts outside quotes, the second inside.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_FIELD_PATTERN}$",
    f'^{_QUOTED_TEXT}(?:"{_PLAIN_TEXT},{_UNCLOSED_FIELD_PATTERN})?$',
)

_FRAGMENT_TYPE = pa.struct(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "opens": pa.bool_(),
        "is_header": pa.bool_(),
        "text": pa.binary(),
    }
)

Split = tuple[str, int]


@dataclass(frozen=True)
class CsvFiles:
    """Scanned CSV files: their raw lines, each file's header, and whether each split starts inside a quoted field."""

    lines: DataFrame
    headers: dict[str, bytes]
    starts_inside: dict[Split, bool]

    @classmethod
    def scan(cls, source: Location) -> CsvFiles:
        """Find the headers and quote states (first pass). Collects one small row per split to the driver."""
        lines_df = source.spark.read.text(source.uri, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "binary(value) AS line",
        )
        summaries_df = lines_df.mapInArrow(
            _summarise_splits,
            "file string, split long, ends_inside array<boolean>, header binary",
        )
        headers, starts_inside = {}, {}
        for file, file_summaries in groupby(
            sorted(summaries_df.collect()), key=itemgetter(0)
        ):
            in_quotes = False
            for summary in file_summaries:
                headers.setdefault(file, summary.header)
                starts_inside[file, summary.split] = in_quotes
                in_quotes = summary.ends_inside[in_quotes]
            if in_quotes:
                raise ValueError(f"a quote is never closed in {file}")
        files = cls(lines_df, headers, starts_inside)
        if split_header_files := [
            file for file, header in headers.items() if header is None
        ]:
            fragments_df = (
                files.pieces()
                .select("fragment.*")
                .where(is_in("file", split_header_files))
            )
            headers.update(
                merge_fragments(fragments_df)
                .where("is_header")
                .selectExpr("file", "binary(record)")
                .collect()
            )
        return files

    def pieces(self) -> DataFrame:
        """Return each complete data ``record`` and each ``fragment`` of a record that spans splits (second pass)."""
        starts_inside = self.starts_inside
        max_bytes = MAX_RECORD_BYTES

        def assemble_records(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split, chunks in _iter_splits(batches):
                if split not in starts_inside:
                    raise RuntimeError(
                        f"{split[0]} is now split differently; set spark.sql.files.minPartitionNum"
                    )
                yield from _iter_split_fragments(
                    split, chunks, starts_inside[split], max_bytes
                )

        return self.lines.mapInArrow(
            assemble_records,
            f"record binary, fragment {from_arrow_type(_FRAGMENT_TYPE).simpleString()}",
        )


def merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble each ``record`` from its consecutive fragments. A split contributes at most two fragments."""
    numbered_df = fragments_df.selectExpr(
        "*", "count_if(opens) OVER (PARTITION BY file ORDER BY split, opens) AS number"
    )
    with_size_df = numbered_df.selectExpr(
        "*", "sum(octet_length(text)) OVER (PARTITION BY file, number) AS size"
    )
    validated_df = with_size_df.where(
        f"IF(size <= {MAX_RECORD_BYTES}, true, raise_error('a record is too long in ' || file))"
    )
    sorted_text_expr = (
        "sort_array(collect_list(struct(split, string(text) AS text))).text"
    )
    return summarise(
        validated_df,
        "file",
        "number",
        is_header="any(is_header)",
        record=f"array_join({sorted_text_expr}, '\\n')",
    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's input lines by split, preserving their order."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            files, offsets, lines = batch.columns
            split_changed = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(offsets[1:], offsets[:-1]),
            )
            boundaries = [0, *(np.flatnonzero(split_changed) + 1).tolist(), len(batch)]
            for start, end in zip(boundaries, boundaries[1:]):
                yield (files[start].as_py(), offsets[start].as_py()), lines[start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), key=itemgetter(0))
    )


def _ends_in_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends in a quoted field: row 0 if the first line starts outside quotes, row 1 if inside.

    Each line either sets the quote state regardless of its previous value, preserves it, or toggles it.
    """
    from_outside, from_inside = (
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return toggle_parity ^ np.where(
        last_reset_idx < 0,
        [[False], [True]],
        (from_outside ^ toggle_parity)[last_reset_idx],
    )


def _summarise_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, offset), chunks in _iter_splits(batches):
        quote_states = [False, True]
        header = None
        header_lines = []
        for lines in chunks:
            in_quotes = _ends_in_quotes(lines)[np.array(quote_states, int)]
            quote_states = in_quotes[:, -1].tolist()
            if offset == 0 and header is None:
                record_ends = np.flatnonzero(~in_quotes[0])
                header_lines += (
                    lines[: record_ends[0] + 1] if len(record_ends) else lines
                ).to_pylist()
                header = b"\n".join(header_lines) if len(record_ends) else None
        summary = {"file": [file], "split": [offset], "ends_inside": [quote_states]}
        yield pa.record_batch(summary | {"header": pa.array([header], pa.binary())})


def _iter_split_fragments(
    split: Split, chunks: Iterable[pa.Array], in_quotes: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def make_fragment_batch(starts_record: bool, text: bytes) -> pa.RecordBatch:
        fragment = {
            "file": split[0],
            "split": split[1],
            "opens": starts_record,
            "is_header": in_header,
            "text": text,
        }
        return pa.record_batch(
            {
                "record": pa.nulls(1, pa.binary()),
                "fragment": pa.array([fragment], _FRAGMENT_TYPE),
            }
        )

    pending_lines, in_header, is_continuation = (
        pa.array([], pa.binary()),
        split[1] == 0,
        in_quotes,
    )
    for chunk in chunks:
        quote_states = _ends_in_quotes(chunk)[int(in_quotes)]
        boundaries = np.append(
            0, np.flatnonzero(~quote_states) + len(pending_lines) + 1
        ).astype(np.int32)
        lines = pa.concat_arrays([pending_lines, chunk])
        records = pc.binary_join(pa.ListArray.from_arrays(boundaries, lines), b"\n")
        pending_lines = lines[boundaries[-1] :]
        in_quotes = quote_states[-1]
        if (
            max(
                pending_lines.total_values_length,
                np.max(pc.binary_length(records), initial=0),
            )
            > max_bytes
        ):
            raise ValueError(f"a record is too long in {split[0]}")
        if len(records):
            if is_continuation:
                yield make_fragment_batch(False, records[0].as_py())
            records = records[int(in_header or is_continuation) :]
            in_header = is_continuation = False
            yield pa.record_batch(
                {"record": records, "fragment": pa.nulls(len(records), _FRAGMENT_TYPE)}
            )
    if in_quotes:
        yield make_fragment_batch(
            not is_continuation, b"\n".join(pending_lines.to_pylist())
        )
