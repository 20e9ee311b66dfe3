import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bordereau.llm import tokens
from bordereau.llm.corpus import read_tokenizer
from bordereau.llm.packing import (
    TournamentTree,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from bordereau.llm.queries import BYTE_TOKENIZER, packed_pieces, build_packing_report
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.tokens import TextEncoder, text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = st.sampled_from(
    [*"'., \n\u00a0\u0301sAΣ1!éÉß×ÿµª", "re", "The", "<|endoftext|>"]
)


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    return (
        encoder.encode(RaggedArray.of_bytes([text.encode() for text in texts]), 1)
        .to_lists()
        .to_pylist()
    )


def verify_and_get_fill_ratio(packed_df, documents, word_ids) -> float:
    """Verify that each token is in exactly one chunk and that sequences have no gaps, then return the fill ratio."""
    expected = []
    for doc_id, text in documents:
        token_ids = [*word_ids(text), 1]
        chunks = [
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (
                doc_id,
                start,
                len(chunk),
                zlib.crc32(pack_token_ids(chunk)),
                len(token_ids),
            )
            for start, chunk in chunks
        ]
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= 2048
    return sum(row.length for row in rows) / (2048 * len(sequences))


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(FRAGMENTS, max_size=20).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, word_ids, texts):
    encoder = text_encoder(word_tokenizer)
    assert encoder.by_word and encode_texts(encoder, texts) == [
        [*word_ids(text), 1] for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(
    word_tokenizer, word_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    encoder = TextEncoder(word_tokenizer)
    assert all(
        encode_texts(encoder, [generate_text(n, 50)])
        == [[*word_ids(generate_text(n, 50)), 1]]
        for n in range(4)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    definition = read_tokenizer(BYTE_TOKENIZER)
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        [*encoding.ids, 1]
        for encoding in map(Tokenizer.from_str(definition).encode, texts)
    ]
    assert encode_texts(TextEncoder(definition), texts) == expected


def test_tournament_tree_first_fit_matches_linear_scan():
    rng = random.Random(0)
    tree = TournamentTree(300, 100)
    bin_loads = [0] * 300
    for size in (rng.randint(1, 100) for _ in range(300)):
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 100
        )
        assert tree.fit_first(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size
    with pytest.raises(ValueError):
        tree.fit_first(101)


def test_packs_sample_data_with_little_padding(spark, sample, word_ids):
    documents = read_rows(sample, "documents", "doc_id", "text")
    assert (
        verify_and_get_fill_ratio(packed_pieces(spark, sample), documents, word_ids)
        > 0.99
    )


def test_packs_all_edge_case_rows(spark, word_ids):
    verify_and_get_fill_ratio(
        build_packing_report(make_documents_df(spark, make_edge_case_documents())),
        make_edge_case_documents(),
        word_ids,
    )


def test_group_assignment_depends_on_seed_not_partitioning(spark, word_tokenizer):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, n % 40)) for n in range(200)]
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            pack_chunks(chunk_documents(df, word_tokenizer, 1, 64, 50, seed), 64).drop(
                "ids"
            )
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded
    assert {(group, sequence_id >> 32) for *_, group, sequence_id, _ in baseline} == {
        (n, n) for n in range(4)
    }


def test_duplicate_rows_are_distributed_across_groups(strained_spark, word_tokenizer):
    docs_df = make_documents_df(strained_spark, [(7, "same")] * 300).repartition(8)
    assert (
        chunk_documents(docs_df, word_tokenizer, 1, group_documents=10)
        .select("group")
        .distinct()
        .count()
        > 4
    )


def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, word_tokenizer, word_ids
):
    a_ids = word_ids("a")
    for texts, expected_ids in (
        (["a a", ""], [*a_ids, *a_ids, 1, 1]),
        (["a a", "a"], [*a_ids, *a_ids, 1, *a_ids, 1, 9, 9, 9]),
    ):
        chunks_df = chunk_documents(
            make_documents_df(spark, enumerate(texts)), word_tokenizer, 1, capacity=8
        )
        (sequence,) = assemble_sequences(
            pack_chunks(chunks_df, 8), pad_id=9, capacity=8
        ).collect()
        assert sequence.ids == pack_token_ids(expected_ids) and [
            chunk.doc_id for chunk in sequence.pieces
        ] == [0, 1]
