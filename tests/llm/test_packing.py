"""Tests for sequence packing: placement against a brute-force reference, and the round trip from pieces back to documents."""

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tallytrace.llm import catalog
from tallytrace.llm.catalog import PACKING_TOKENS, tokenizer_file
from tallytrace.llm.packing import (
    MAX_SEPARATED_REPEATS,
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    prose,
    tokenize_text,
    with_conflicting_columns,
)

NAME, END_ID = PACKING_TOKENS


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def validate_and_get_sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    """Return each sequence's length, asserting that it is filled from offset 0 without gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 0 < piece.length <= capacity - piece.offset
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def squares(levels: Counter) -> int:
    return sum(
        count**2 for level, count in Counter(levels.values()).items() if level < 12
    )


@given(st.lists(st.integers(1, 12), max_size=80))
@settings(deadline=None)
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, levels = SumOfSquaresPacker(12), Counter()
    for size in sizes:
        candidates = [
            levels + Counter({bin_id: size})
            for bin_id in [*levels, "new"]
            if levels[bin_id] + size <= 12
        ]
        bin_id, offset = packer.place(size)
        assert offset == levels[bin_id] <= 12 - size
        levels[bin_id] += size
        assert squares(levels) == min(map(squares, candidates))


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(1, MAX_SEPARATED_REPEATS)),
        max_size=12,
    )
)
@settings(deadline=None)
def test_repeated_item_is_placed_in_best_bin_without_a_copy(items):
    packer, levels = SumOfSquaresPacker(12), Counter()
    for origin, (size, repeats) in enumerate(items):
        used_bins = set()
        for _ in range(repeats):
            eligible_bins = [
                bin_id
                for bin_id in [*levels, "new"]
                if levels[bin_id] + size <= 12 and bin_id not in used_bins
            ]
            min_cost = min(
                squares(levels + Counter({bin_id: size})) for bin_id in eligible_bins
            )
            bin_id, offset = packer.place(size, origin)
            assert bin_id not in used_bins and offset == levels[bin_id] <= 12 - size
            used_bins.add(bin_id)
            levels[bin_id] += size
            assert squares(levels) == min_cost


def test_remainders_of_long_repeated_document_use_separate_bins():
    packer = SumOfSquaresPacker(12)
    sizes = [*[12] * 5 * MAX_SEPARATED_REPEATS, 6] * 2
    assert len({packer.place(size, origin=1)[0] for size in sizes}) == len(sizes)


def test_heavily_repeated_row_still_packs_densely():
    packer = SumOfSquaresPacker(100)
    assert (
        len({packer.place(5, origin=1)[0] for _ in range(20_000)})
        <= 1000 + 2 * MAX_SEPARATED_REPEATS
    )


def test_document_epochs_are_packed_into_different_sequences(spark):
    rng = Random(2)
    rows = [(doc_id, prose(rng, rng.randint(0, 40))) for doc_id in range(300)] * 2
    pieces = pack_documents(
        create_dataframe(spark, rows), tokenizer_file(NAME), END_ID, capacity=64
    ).collect()
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) == len(pieces)
    lengths = validate_and_get_sequence_lengths(pieces, 64)
    assert sum(lengths.values()) >= 0.96 * 64 * len(lengths)


def test_edge_case_rows_split_only_at_capacity_and_round_trip(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(rng, 50_000),
        *(prose(rng, 9) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another text")]
    docs_df = with_conflicting_columns(create_dataframe(spark, rows))
    packed_df = pack_documents(
        docs_df, tokenizer_file(NAME), END_ID, capacity=64, docs_per_shard=100
    )

    pieces = packed_df.collect()
    tokenized = [(doc_id, tokenize_text(NAME, text, END_ID)) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 64]))
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    ) == Counter(expected)

    sequences = {
        sequence_id: bytearray(pack_token_ids([70_000] * 64))
        for sequence_id in validate_and_get_sequence_lengths(pieces, 64)
    }
    for piece in pieces:
        sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ] = piece.ids
    assert_rows_equal(
        build_padded_sequences(packed_df, pad_id=70_000, capacity=64).select(
            "sequence_id", "ids"
        ),
        sequences.items(),
    )
    assert_rows_equal(
        pack_documents(
            docs_df.repartition(5), tokenizer_file(NAME), END_ID, 64, docs_per_shard=100
        ),
        pieces,
    )


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(
        create_dataframe(spark, []), tokenizer_file(NAME), END_ID
    ).isEmpty()


def test_sample_documents_pack_with_little_padding(spark, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: tokenize_text(NAME, row["text"], END_ID)
        for row in by_hand.table(sample_dir, "documents")
    }
    pieces = catalog.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (
            piece.ids_crc32 == zlib.crc32(pack_token_ids(expected_ids))
            and len(expected_ids) == piece.length
        )
    lengths = validate_and_get_sequence_lengths(pieces, 2048)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(lengths.values())
        >= 0.96 * 2048 * len(lengths)
    )
