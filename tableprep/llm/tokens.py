"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tableprep.functions.columns import col
from tableprep.llm.frames import broadcast, text_or_empty

TOKEN_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = "piece int, start bigint, length bigint, ids binary"
_BATCH_BYTES = 8 << 20
_WORDS_PER_CALL = 500
_PUNCTUATION = b".,;:!?"
# Used to detect tokenizers that preserve case or whitespace, or merge tokens across words.
_PROBE_TEXT = " It's  A\ttest,\n\nof 12 34 \u0301Words . In the\r\nEND: e.g. U.S.; yes!? etc...\v\f"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split into pieces of ``capacity`` tokens.

    Returns the ``key`` (aliased as ``doc_id``), the zero-based ``piece`` index, its ``start`` offset
    in the document, its ``length`` and its ``ids`` as little-endian 32-bit integers. Only a
    document's last piece can be shorter, and a null or empty text yields just the EOS token. Special
    token strings are encoded as ordinary text. The tokenizer file is read only on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = broadcast(
        docs.sparkSession, CachingEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_split_batch, batches)):
            ids, end_offsets = encoder.value.encode(batch["text"])
            yield _build_piece_batch(
                batch["doc_id"], ids, end_offsets, capacity, eos_token_id
            )
            pa.default_memory_pool().release_unused()

    rows = docs.select(
        col(key).alias("doc_id"), F.make_valid_utf8(text_or_empty(text)).alias("text")
    )
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])
    return rows.mapInArrow(tokenize_batches, schema)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when whitespace only separates tokens.

    Words repeat often, so caching saves most of the work, and even more if the tokenizer is also
    case-insensitive and splits punctuation from words. Each worker caches the first ``remembered``
    distinct words it sees, which include the common ones.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 1_500_000) -> None:
        self._definition = tokenizer_json
        self._remembered = remembered
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self._tokenizer is None:
            self._load()
        if not self._by_words:
            ids_per_text = [self._ids_of(text.as_py()) for text in texts]
            return np.fromiter(chain(*ids_per_text), TOKEN_DTYPE), np.cumsum(
                [len(ids) for ids in ids_per_text]
            )
        words = pc.ascii_split_whitespace(
            _normalize_texts(texts) if self._simplify else texts
        )
        ids = self._look_up(words.flatten().cast(pa.string()))
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        per_word_ids = self._encode_words(_PROBE_TEXT.split()).flatten().to_pylist()
        self._by_words = per_word_ids == self._ids_of(_PROBE_TEXT)
        self._simplify = per_word_ids == self._ids_of(
            _normalize_texts(pa.array([_PROBE_TEXT]))[0].as_py()
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Cached words come first so their dictionary indices stay stable; new words are appended.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = [
            self._encode_words(
                dict_encoded.dictionary.slice(start, _WORDS_PER_CALL).to_pylist()
            )
            for start in range(
                num_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL
            )
        ]
        lookup_table = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = (
            dict_encoded.dictionary[: self._remembered],
            lookup_table[: self._remembered],
        )
        return lookup_table.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space before any ``_PUNCTUATION`` that follows one.

    An uppercase letter is preserved if a non-ASCII character follows, because a combining accent
    may compose with only one of its cases.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].copy()
    is_letter = ((data | 32) - ord("a") < 26)[:-1]
    data[:-1] |= (is_letter & (data[1:] < 128)).view(np.uint8) * np.uint8(32)
    is_punctuation = reduce(or_, (data[1:] == char for char in _PUNCTUATION))
    space_positions = np.flatnonzero(is_letter & is_punctuation) + 1
    offsets = offsets - offsets[0]
    buffers = (
        offsets + np.searchsorted(space_positions, offsets),
        np.insert(data, space_positions, ord(" ")),
    )
    return pa.Array.from_buffers(
        texts.type, len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with a few megabytes of text each, to bound memory for words."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    _, starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // _BATCH_BYTES, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    capacity: int,
    eos_token_id: int,
) -> pa.RecordBatch:
    token_counts = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
    piece_counts = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    length = np.minimum(token_counts[doc_index] - piece_index * capacity, capacity)
    offsets = (np.concatenate([[0], np.cumsum(length)]) * TOKEN_DTYPE.itemsize).astype(
        np.int32
    )
    ids_with_eos = np.insert(
        ids.astype(TOKEN_DTYPE, copy=False), end_offsets, eos_token_id
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids_with_eos)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
        }
    )
