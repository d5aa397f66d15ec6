"""Tokenize documents and split the token ids into pieces of bounded length."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from remitlake.llm.frames import broadcast_model
from remitlake.llm.words import iter_strings

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Encodes text to token ids using a `tokenizers` JSON definition, without adding special tokens.

    Plain byte-level BPE tokenizers run on tiktoken, which produces the same ids in a quarter of the time.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, text: str) -> np.ndarray:
        try:
            if self._byte_pairs:
                return self._byte_pairs.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            pass  # Fall back to `tokenizers`: tiktoken's regex engine fails on a million consecutive spaces.
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _byte_pairs(self) -> tiktoken.Encoding | None:
        spec = json.loads(self._definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if not is_plain_byte_level or spec["normalizer"] or model["type"] != "BPE":
            return None
        # tiktoken applies merges in token id order, so the merge list must be in that order too.
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            return None
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        regular_tokens = (
            (token, rank)
            for token, rank in model["vocab"].items()
            if token not in special_tokens
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in regular_tokens
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split only the results longer than `max_length`.

    The first piece holds the remainder, so all other pieces are full length. Returns `doc_id`, `piece` (0-based),
    `start` (token offset within the document), `length` and `ids` (little-endian uint32).

    Null or empty text yields one piece containing only `end_id`. Null ids and duplicate rows are processed
    like any other row, other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1:
        raise ValueError("a piece must have room for a token")
    encoder = broadcast_model(
        documents.sparkSession, Encoder(Path(tokenizer_file).read_text("utf-8"))
    )
    schema = ArrayType(
        StructType.fromDDL("piece int, start long, length long, ids binary")
    )

    def tokenize_to_pieces(text: str) -> list[tuple]:
        ids = np.append(encoder.value.encode(text), np.uint32(end_id)).astype(
            "<u4", copy=False
        )
        bounds = [0, *range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)]
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(pairwise(bounds))
        ]

    @arrow_udf(schema)
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tokenize_to_pieces(text) for text in iter_strings(texts)],
            to_arrow_type(schema),
        )

    return documents.select("doc_id", inline_outer(tokenize_batch("text")))
