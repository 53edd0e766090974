"""Encode batches of texts as token ids using a ``tokenizers`` JSON file."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from panelcast.llm.arrays import sizes_to_offsets, slice_by_size
from panelcast.llm.text import CHUNK_BYTES, SPACE, split_at_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Distinct words are concatenated into strings of about this size before being passed to the tokenizer.
BYTES_PER_CALL = 1024


def read_tokenizer_json(path: str | os.PathLike | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens, padding or truncation.

    A byte-level BPE never merges across the space before a word. With such a tokenizer each distinct word in a batch
    is encoded only once, which avoids most of the work.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = (
            _bytes_per_token(self._tokenizer)
            if _splits_before_words(self._tokenizer)
            else None
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. The batch is processed in chunks that share one word dictionary."""
        if self._token_bytes is None or not any(texts):
            return self._encode_each(texts)
        chunks = [
            _split_into_words(texts[chunk])
            for chunk in slice_by_size(list(map(len, texts)), CHUNK_BYTES)
        ]
        words = (
            pa.chunked_array([chunk_words for chunk_words, _ in chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        chunks = [text_bounds for _, text_bounds in chunks]
        ids_per_word = self._encode_words(words.dictionary)
        ids_per_text = []
        word_offset = 0
        for text_bounds in chunks:
            chunk_tokens = ids_per_word.take(
                words.indices.slice(word_offset, text_bounds[-1])
            )
            ids_per_text += np.split(
                chunk_tokens.values.to_numpy(),
                chunk_tokens.offsets.to_numpy()[text_bounds[1:-1]],
            )
            word_offset += text_bounds[-1]
        return ids_per_text

    def _encode_each(self, texts: list[bytes]) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(
                encode([text.decode()], add_special_tokens=False)[0].ids, np.uint32
            )
            for text in texts
        ]

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each word.

        Words are concatenated into one call only where the tokenizer is guaranteed to split them again. Token byte
        lengths are then used to map the ids back to their words.
        """
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        content = words.buffers()[2].to_pybytes()[: offsets[-1]]
        is_segment_boundary = ~_word_start_mask(content)[offsets]
        is_segment_boundary[
            [chunk.start for chunk in slice_by_size(sizes, BYTES_PER_CALL)]
        ] = True
        segments = [
            content[start:end]
            for start, end in pairwise(offsets[is_segment_boundary].tolist())
        ]
        ids = np.concatenate(self._encode_each(segments))
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _split_into_words(texts: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the words of all texts, including leading spaces, and the text boundaries as word indices."""
    content = b"".join(texts)
    text_offsets = sizes_to_offsets(list(map(len, texts)))
    is_boundary = _word_start_mask(content)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(content, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _word_start_mask(content: bytes) -> np.ndarray:
    """Mark the spaces that follow a visible ASCII character or precede a-z. The mask also covers the end offset."""
    characters = np.frombuffer(content, np.uint8)
    before, after = characters[:-2], characters[2:]
    is_word_start = np.zeros(len(characters) + 1, bool)
    adjacent_to_word = ((before > SPACE) & (before < 0x7F)) | (
        (after >= ord("a")) & (after <= ord("z"))
    )
    is_word_start[1:-2] = (characters[1:-1] == SPACE) & adjacent_to_word
    return is_word_start


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(symbol) is not None for symbol in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table from token id to byte length.

    A byte-level vocabulary represents each byte as one character, whereas added tokens are stored verbatim.
    """
    sizes = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(sizes) + 1, np.int32)
    table[list(sizes)] = list(sizes.values())
    return table
