"""Fill-in-the-middle (FIM): move a random span of each text to its end to train a model on infilling.

Implements the transformation from Bavarian et al., "Efficient training of language models to fill in
the middle" (2022). Texts are never decoded. Each batch is processed as a single UTF-8 buffer, and a
sparse index of its multibyte characters converts split points between code point offsets and byte
offsets.
"""

from dataclasses import astuple, dataclass
from functools import partial
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.llm.frames import text_or_empty, with_struct_fields

Unit = Literal["character", "token", "line"]

PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")

_RESULT_SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
# Output order of the prefix (0), middle (1) and suffix (2) for each form.
_SPAN_ORDERS = np.array([(0, 1, 2), (0, 2, 1), (2, 0, 1)])
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three spans. They must not overlap each other or themselves."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        for (i, first), (j, second) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (i != j and first in second):
                raise ValueError(f"the sentinels {first!r} and {second!r} overlap")


class MultibyteIndex:
    """Sparse index for converting between byte and code point offsets in valid UTF-8.

    Stores the position of each multibyte character and a running count of continuation bytes. The
    offsets differ by a constant between entries, so ASCII characters need no entry.
    """

    def __init__(self, utf8: np.ndarray) -> None:
        self._at_bytes = np.flatnonzero(utf8 >= 0xC0)
        lead_bytes = utf8[self._at_bytes]
        self._excess_before = np.append(
            0, np.cumsum(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        )
        self._at_chars = self._at_bytes - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._at_bytes)

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - self._excess_before[np.searchsorted(self._at_bytes, offsets)]

    def to_bytes(self, offsets: np.ndarray) -> np.ndarray:
        return offsets + self._excess_before[np.searchsorted(self._at_chars, offsets)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    unit: Unit = "token",
    sentinels: Sentinels = Sentinels(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply document-level FIM to ``percent`` of the texts, ``spm_percent`` of those suffix-first.

    Each text is split at two boundaries among its ``n_units`` characters, lines or tokens. A token
    is a run of ASCII letters or any other single character. Adds ``n_units``, ``form``,
    ``prefix_chars`` and ``middle_chars`` (in code points, null if plain) and ``output``. Equal split
    points give an empty middle. A text stays plain if it is null or empty, or if it contains a
    sentinel, which would make the transformation irreversible.

    Split points and form are derived from the SHA-256 of ``<seed>:<key>``, so retries, duplicate
    rows and rows with equal keys get the same random values. A null key is treated as an empty
    string. Invalid UTF-8 is replaced with U+FFFD. No shuffle is needed, and memory use scales with
    the longest text.
    """
    if unit not in ("character", "token", "line"):
        raise ValueError("unit must be 'character', 'token' or 'line'")
    content = F.make_valid_utf8(text_or_empty(text))
    digest = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(key)), 256))
    transform = partial(
        _transform_batch, percent, spm_percent, unit, astuple(sentinels)
    )

    def transform_in_chunks(texts: pa.Array, digests: pa.Array) -> pa.Array:
        draws = (
            np.frombuffer(b"".join(digests.to_pylist()), ">u4")
            .reshape(-1, 8)
            .astype(np.int64)
        )
        sizes = pc.binary_length(texts).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _BATCH_BYTES, return_index=True
        )
        ranges = zip(starts, [*starts[1:], len(texts)])
        return pa.concat_arrays(
            [transform(texts[start:end], draws[start:end]) for start, end in ranges]
        )

    # Marked nondeterministic only to stop filter pushdown from duplicating this expensive UDF call.
    return with_struct_fields(
        docs,
        F.arrow_udf(transform_in_chunks, _RESULT_SCHEMA).asNondeterministic()(
            content, digest
        ),
    )


def restore_original_text(
    output: str = "output", form: str = "form", marks: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the input text of :func:`fill_in_middle` from its output and form columns."""

    def text_after(sentinel: str) -> Column:
        return F.substring_index(col(output), sentinel, -1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        prefix = F.substring_index(text_after(marks.prefix), prefix_end, 1)
        suffix = F.substring_index(text_after(marks.suffix), suffix_end, 1)
        return F.concat(prefix, text_after(marks.middle), suffix)

    return (
        F.when(col(form) == PSM, reassemble(marks.suffix, marks.middle))
        .when(col(form) == SPM, reassemble(marks.middle, marks.prefix))
        .otherwise(col(output))
    )


def _transform_batch(
    percent: int,
    spm_percent: int,
    unit: Unit,
    sentinels: tuple[str, str, str],
    texts: pa.Array,
    draws: np.ndarray,
) -> pa.StructArray:
    utf8, byte_offsets = _texts_to_buffers(texts)
    index = MultibyteIndex(utf8)
    char_offsets = index.to_chars(byte_offsets)
    unit_starts = (
        None if unit == "character" else _find_unit_offsets(utf8, byte_offsets, unit)
    )
    unit_offsets = (
        char_offsets
        if unit_starts is None
        else np.searchsorted(unit_starts, byte_offsets)
    )
    unit_counts = np.diff(unit_offsets)
    split_points = unit_offsets[:-1, None] + np.sort(
        draws[:, :2] % (unit_counts[:, None] + 1)
    )
    if unit_starts is not None:
        split_points = index.to_chars(unit_starts[split_points])

    is_plain = (unit_counts == 0) | (draws[:, 2] % 100 >= percent)
    for sentinel in sentinels:
        is_plain |= pc.match_substring(texts, sentinel).to_numpy(zero_copy_only=False)
    forms = np.select([is_plain, draws[:, 3] % 100 >= spm_percent], [0, 1], 2)
    span_offsets = np.append(
        np.column_stack([byte_offsets[:-1], index.to_bytes(split_points)]), len(utf8)
    )
    fields = {
        "n_units": pa.array(unit_counts),
        "form": pa.array(FORMS).take(forms),
        "prefix_chars": pa.array(split_points[:, 0] - char_offsets[:-1], mask=is_plain),
        "middle_chars": pa.array(
            split_points[:, 1] - split_points[:, 0], mask=is_plain
        ),
        "output": _arrange_spans(
            _buffers_to_texts(utf8, span_offsets), forms, sentinels
        ).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_unit_offsets(
    utf8: np.ndarray, byte_offsets: np.ndarray, unit: Unit
) -> np.ndarray:
    """Return the starting byte offset of each token or line, followed by the final end offset."""
    is_boundary = np.zeros(len(utf8) + 1, bool)
    if unit == "line":
        is_boundary[1:] = utf8 == ord("\n")
    else:
        lowercased = utf8 | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_boundary[:-1] = utf8 & 0xC0 != 0x80
        is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[byte_offsets] = True
    return np.flatnonzero(is_boundary)


def _arrange_spans(
    spans: pa.Array, forms: np.ndarray, sentinels: tuple[str, str, str]
) -> pa.Array:
    """Concatenate each text's three ``spans`` in its form's order, adding sentinels unless it is plain."""
    markers = pa.array([*sentinels, ""], pa.large_string())
    order = _SPAN_ORDERS[forms]
    marker_indices = np.where(
        forms[:, None] == FORMS.index(PLAIN), len(sentinels), order
    )
    span_indices = len(markers) + 3 * np.arange(len(forms))[:, None] + order
    take_indices = np.stack([marker_indices, span_indices], axis=-1).ravel()
    utf8, offsets = _texts_to_buffers(
        pa.concat_arrays([markers, spans]).take(take_indices)
    )
    return _buffers_to_texts(utf8, offsets[::6].copy())


def _texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_texts(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets)
    data_buffer = pa.py_buffer(utf8)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, data_buffer
    )
