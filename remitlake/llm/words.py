"""Splitting texts into words inside tasks."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
_ASCII_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
# The punctuation and spaces of the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION_RE = re.compile("[\x80-\xbf\u2000-\u206f\u3000-\u3003]")
_SLICE_BYTES = 1 << 20


def split_normalized_words(text: str) -> list[bytes]:
    """Runs of digits, ASCII letters and non-ASCII characters, in UTF-8 with A-Z lower-cased."""
    return text.encode().translate(_ASCII_FOLD_TABLE).split()


def hash_words(text: str) -> np.ndarray:
    """A 64-bit hash of each word, whatever its case and the punctuation around it."""
    spaced = (
        _UNICODE_PUNCTUATION_RE.sub(" ", text.lower())
        .encode()
        .translate(_ASCII_FOLD_TABLE)
    )
    words = chain.from_iterable(
        part.split() for part in _slice_at_word_boundaries(spaced)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """The texts of a column one by one, a null as the empty text and bytes that are no UTF-8 as U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def iter_text_chunks(
    texts: Iterable[str], characters: int = 200_000, rows: int = 64
) -> Iterator[list[str]]:
    """Runs of whole texts that are small enough for their working arrays to stay in the CPU's cache."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= characters or len(chunk) == rows:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _slice_at_word_boundaries(spaced: bytes) -> Iterator[bytes]:
    """Parts that end between words, so that a huge text never becomes one list of words."""
    start = 0
    while (end := spaced.find(b" ", start + _SLICE_BYTES)) >= 0:
        yield spaced[start:end]
        start = end
    yield spaced[start:]
