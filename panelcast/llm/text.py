"""Batch word tokenization, and a helper for running batch text functions as Arrow UDFs."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from panelcast.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    slice_by_size,
)

SPACE = 0x20
# Target number of bytes of text passed to a batch function per call.
CHUNK_BYTES = 2 << 20


def make_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table.lower() if lower_case else table)


WHITE_SPACE = b" \t\n\v\f\r"
VERBATIM_WORDS = make_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE_WORDS = make_translation_table(WHITE_SPACE, lower_case=True)
# Non-alphanumeric ASCII characters are separators; all non-ASCII characters are treated as word characters.
ALPHANUMERIC_WORDS = make_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, which are indexed consecutively across the batch.

    Text ``i`` covers the word indices ``[bounds[i], bounds[i + 1])``. ``spaced`` holds all words, delimited and
    surrounded by single spaces. ``offsets`` holds the position in it of the space before each word and after the last.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        characters = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = characters != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = edges[0::2]
        self._ends = edges[1::2]
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.offsets = sizes_to_offsets(self._ends - self._starts + 1)
        in_word[self._starts] = in_word[-1] = True
        self.spaced = characters[in_word].tobytes()

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = split_at_offsets(self.spaced, self.offsets).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of ``length`` words within a single text."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )
        return starts, rolling_hashes(self.hashes, length)[starts]

    def joined(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)`` joined by single spaces."""
        return self.spaced[self.offsets[start] + 1 : self.offsets[end]]

    def byte_span(self, text: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of the words in ``[start, end)`` within their original text."""
        text_offset = self._text_starts[text]
        return int(self._starts[start] - text_offset), int(
            self._ends[end - 1] - text_offset
        )


def split_at_offsets(
    content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow array of the byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes. Nulls become empty, and invalid sequences become replacement characters."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def map_texts(
    text: Column | str, batch_fn: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It takes a few megabytes of whole texts and returns one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        results = [
            pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(utf8(text))
