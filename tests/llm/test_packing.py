import os
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from remitlake.llm import jobs
from remitlake.llm.frames import HOT_KEY_MIN_ROWS
from remitlake.llm.packing import assign_bins_best_fit, pack_pieces, assemble_sequences
from remitlake.llm.tokens import Encoder, tokenize_and_chunk, default_tokenizer_file
from remitlake.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def assert_contiguous_offsets(packed_pdf, capacity):
    for _, pieces in packed_pdf.sort_values("offset").groupby("sequence_id"):
        *offsets, total_length = accumulate(pieces["length"], initial=0)
        assert list(pieces["offset"]) == offsets and total_length <= capacity


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_matches_linear_scan(case):
    capacity, lengths = case
    free_space = []
    for length, (bin_id, offset) in zip(
        lengths, assign_bins_best_fit(lengths, capacity), strict=True
    ):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        assert (
            free_space[bin_id]
            == min(space for space in free_space if space >= length)
            == capacity - offset
        )
        free_space[bin_id] -= length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_best_fit_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        list(assign_bins_best_fit([length], 8))


@settings(deadline=None, database=None)
@given(
    text=st.lists(
        st.text() | st.sampled_from(["<|endoftext|>", "  ", "\n", "'s", " the"])
    ).map("".join)
)
def test_fast_encoder_matches_tokenizer_ids(tokenizer, encoder, text):
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_falls_back_for_unsupported_texts_and_tokenizers(tokenizer, encoder):
    padded_text = " " * 1_100_000 + "x"
    assert (
        encoder.encode(padded_text).tolist()
        == tokenizer.encode(padded_text, add_special_tokens=False).ids
    )
    word_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert (
        Encoder(word_tokenizer.to_str()).encode("A Cat").tolist()
        == word_tokenizer.encode("A Cat", add_special_tokens=False).ids
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((size, " a" * size) for size in (1022, 1023, 1024, 2047)),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(0, end - 1024)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                zlib.crc32(np.array(token_ids[start:end], "<u4")),
            ] += 1
    packed_df = jobs.build_packing_manifest(
        add_conflicting_columns(documents(spark, rows))
    )
    assert Counter(row[:5] for row in packed_df.collect()) == expected
    assert_contiguous_offsets(packed_df.toPandas(), 1024)


def test_grouped_packing_is_close_to_single_pass_and_independent_of_partitioning(spark):
    lengths = random.Random(1).choices(range(1, 65), k=4000)
    pieces_df = create_local_df(
        spark,
        ((i, 0, n) for i, n in enumerate(lengths)),
        "doc_id long, piece int, length long",
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), 64, group_size=1000)
    single_pass_bin_count = len(
        {
            bin_id
            for bin_id, _ in assign_bins_best_fit(sorted(lengths, reverse=True), 64)
        }
    )
    assert_contiguous_offsets(packed_df.toPandas(), 64)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= 1.005 * single_pass_bin_count
    )
    repacked_df = pack_pieces(pieces_df.repartition(5), 64, group_size=1000)
    assert collect_sorted_tuples(
        packed_df.select(*repacked_df.columns)
    ) == collect_sorted_tuples(repacked_df)


def test_packing_preserves_all_duplicates_of_a_hot_key(spark):
    rows = [
        *((i, 0, 1 + i % 64) for i in range(2 * HOT_KEY_MIN_ROWS)),
        *[(None, 0, 7)] * HOT_KEY_MIN_ROWS,
    ]
    pieces_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    packed_df = pack_pieces(pieces_df, 64, group_size=1000)
    assert_contiguous_offsets(packed_df.toPandas(), 64)
    actual = collect_sorted_tuples(packed_df)
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert (
        collect_sorted_tuples(
            pack_pieces(pieces_df.repartition(5), 64, group_size=1000)
        )
        == actual
    )


def test_sequences_decode_to_original_documents(spark, tokenizer):
    texts = {doc_id: prose(doc_id, doc_id) for doc_id in range(30)}
    pieces_df = tokenize_and_chunk(
        documents(spark, texts.items()), default_tokenizer_file(), 128, end_id=50256
    )
    decoded = {}
    for row in assemble_sequences(pack_pieces(pieces_df, 128)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded.update(
            zip(
                row.doc_ids,
                (tokenizer.decode(part[:-1]) for part in parts),
                strict=True,
            )
        )
    assert decoded == texts


def test_packing_manifest_handles_empty_input(no_documents):
    assert jobs.build_packing_manifest(no_documents).isEmpty()
