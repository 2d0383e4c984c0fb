"""Token counting and encoding with a public byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from shelfcast.llm.words import SPACE, make_text_udf, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The default vocabulary's pre-tokenization regex, applied before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_MAX_CACHED_WORDS = 2**18


class Tokenizer:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file, by default from ``TOKENIZER_DIR``.

    The file is read only on the machine that submits the job; the ranks are serialized with tasks.
    """

    def __init__(self, path: str | None = None):
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = len(ranks)
        self.encoding = tiktoken.Encoding(
            path.stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def count(self, text: Column | str) -> Column:
        """Return the exact token count, or 0 for null."""
        return make_text_udf(_TokenCountCache(self.encoding).of_texts, "long")(text)

    def encode(self, text: Column | str) -> Column:
        """Return the token ids (empty for null). Special tokens are encoded as ordinary text."""
        return make_text_udf(self._ids, "array<int>")(text)

    def _ids(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.encoding.encode_ordinary, texts.to_pylist()), pa.list_(pa.int32())
        )


class _TokenCountCache(dict):
    """Per-task cache of token counts by word. Stops adding entries once full and never evicts."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding

    def __missing__(self, word: str) -> int:
        token_count = len(self._encoding.encode_ordinary(word))
        if len(self) < _MAX_CACHED_WORDS:
            self[word] = token_count
        return token_count

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Sum per-word token counts for each text; a word's leading space always starts a token."""
        data, offsets = utf8_bytes(texts)
        values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(values) + 1, bool)
        is_boundary[:-2] = (values[:-1] == SPACE) & ~_IS_WHITESPACE_LEAD_BYTE[
            values[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(map(self.__getitem__, unique_words), np.int64)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(token_counts[words.indices.to_numpy()])]
        )
        return pa.array(np.diff(prefix_sums[np.searchsorted(bounds, offsets)]))
