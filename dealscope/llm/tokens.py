"""Batch encoding of text to token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from array import array
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dealscope.llm.batches import concat_texts
from dealscope.llm.words import build_byte_mask_table
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
VISIBLE_ASCII = build_byte_mask_table(rb"[!-~]")
PUNCTUATION = ".,;:!?"
ASCII_LETTERS = build_byte_mask_table(rb"[A-Za-z]")
MARKS = build_byte_mask_table(f"[{PUNCTUATION}]".encode())

# Each distinct word is encoded once per batch, so larger batches are more efficient.
ENCODING_BATCH_BYTES = 1 << 24
WORDS_PER_CALL = 32

# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
BYTE_TO_UNICODE[list(UNPRINTABLE_BYTES)] = 0x100 + np.arange(len(UNPRINTABLE_BYTES))


def default_tokenizer_path() -> str:
    """Return the URI of the default byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give the path of a tokenizer file, or set TOKENIZER_DIR to the folder of the default one"
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"


class Encoder:
    """Batch encoder that produces the same ids as tokenizing each full text, without adding special tokens.

    A byte-level BPE never merges across the space before a word or the punctuation after it. Texts are therefore split
    there and each distinct segment is encoded once, which is several times faster. Other tokenizers get full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_into_words(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offset of each text's first id."""
        data, offsets = concat_texts(texts)
        splits = self._cuts(data, offsets)
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        ids, starts = concat_texts(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            np.frombuffer(ids, np.uint32),
            starts[np.searchsorted(splits, offsets)] // 4,
        )

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries, plus positions where adjacent bytes guarantee a tokenizer split."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_words:
            mask_tables = (VISIBLE_ASCII, ASCII_LETTERS, MARKS)
            visible, letter, punct = (
                np.frombuffer(data.translate(table), bool).copy()
                for table in mask_tables
            )
            text = np.frombuffer(data, np.uint8)
            # U+00C0 to U+00FF are also letters, except for the multiplication and division signs.
            accented = np.flatnonzero((text[:-1] == 0xC3) & (text[1:] | 0x20 != 0xB7))
            visible[accented] = visible[accented + 1] = letter[accented + 1] = True
            inner = text[1:-1]
            lone_lf = (inner == ord("\n")) & visible[:-2] & visible[2:]
            is_split[1:-2] = (
                (inner == ord(" ")) & (visible[:-2] | visible[2:])
                | letter[:-2] & punct[1:-1]
                | lone_lf
            )
            is_split[2:-1] |= lone_lf
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes. Plain words skip pre-tokenization and go straight to the model."""
        is_word = pc.and_(
            pc.match_substring_regex(segments, r"^ ?\pL+$"), self._by_words
        )
        non_word_ids = [
            array(
                "I", self._tokenizer.encode(segment, add_special_tokens=False).ids
            ).tobytes()
            for segment in segments.filter(pc.invert(is_word)).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                self._word_ids(segments.filter(is_word)),
                pa.array(non_word_ids, pa.large_binary()),
            ]
        )
        return ids.take(np.argsort(np.argsort(~np.asarray(is_word), kind="stable")))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode several words per model call, delimited by 0xFF, which is invalid in UTF-8 and so is never merged."""
        if not len(words):
            return pa.array([], pa.large_binary())
        data, offsets = concat_texts(words)
        delimited = np.insert(np.frombuffer(data, np.uint8), offsets[1:], 0xFF)
        chars = BYTE_TO_UNICODE[delimited].tobytes().decode("utf-16-le")
        word_idx = np.arange(len(words))
        splits = [*(offsets[:-1] + word_idx)[::WORDS_PER_CALL].tolist(), len(chars)]
        tokens = map(
            self._tokenizer.model.tokenize,
            (chars[start:end] for start, end in zip(splits, splits[1:])),
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32)
        is_delimiter = ids == self._tokenizer.token_to_id("\xff")
        buffers = map(
            pa.py_buffer,
            (
                4 * np.append(0, np.flatnonzero(is_delimiter) - word_idx),
                ids[~is_delimiter],
            ),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE with no added tokens that per-word encoding could split or miss."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        tokenizer.normalizer is None
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer_config.items()
        and [token for token in tokenizer.get_vocab() if "\xff" in token] == ["\xff"]
        and not any(
            token.lstrip
            or token.rstrip
            or token.content.isalpha()
            or set(token.content) & set(f"{PUNCTUATION} \n")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
