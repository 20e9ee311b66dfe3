import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bordereau.llm.bpe import compile_codec, compile_lexicon, encode_texts
from bordereau.llm.bpe_rules import BpeRules
from bordereau.llm.corpus import read_tokenizer
from bordereau.llm.queries import BYTE_TOKENIZER, bpe_round_trip
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.transducer import Transducer, compile_transducer
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    read_rows,
    sha256,
)
from tests.support import assert_same_rows, collect_sorted_rows

TOKENIZER_JSON = read_tokenizer(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
BPE_RULES = BpeRules(TOKENIZER_JSON)

FRAGMENTS = st.sampled_from(
    [*"' \n\t\u00a0stdm1!é語", "re", "ll", "ve", "the", "<|endoftext|>", "a" * 130]
)
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=25).map("".join)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def make_transducer(tmp_path, entries: dict[bytes, list[int]]) -> Transducer:
    path = tmp_path / f"lexicon-{len(entries)}"
    path.write_bytes(compile_transducer(entries.items()))
    return Transducer(str(path))


@pytest.fixture(scope="module")
def lexicon(tmp_path_factory) -> Transducer:
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(compile_lexicon([b"the", b" the", b"'s"], BPE_RULES))
    return Transducer(str(path))


@settings(max_examples=1500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encoding_matches_reference_tokenizer(lexicon, texts):
    ids = encode_texts(
        RaggedArray.of_bytes([text.encode() for text in texts]), BPE_RULES, lexicon
    )
    assert ids.to_lists().to_pylist() == list(map(ids_of, texts))


def test_transducer_translates_only_known_words(tmp_path):
    entries = {
        b"cat": [1],
        b"cats": [1, 9],
        b"catalog": [2, 3],
        b"dog": [4],
        b"\xff\x00": [5, 6, 7],
    }
    query_words = [b"ca", *entries, b"catsup", b"", b"x"]
    is_known, ids = make_transducer(tmp_path, entries).translate(
        RaggedArray.of_bytes(query_words)
    )
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_lists().to_pylist() == list(entries.values())
    assert (
        not make_transducer(tmp_path, {})
        .translate(RaggedArray.of_bytes(query_words))[0]
        .any()
    )


def test_transducer_shares_common_suffixes(tmp_path):
    entries = {
        bytes([stem]) + suffix: [stem, i]
        for stem in b"bcfm"
        for i, suffix in enumerate([b"ings", b"ed"])
    }
    transducer = make_transducer(tmp_path, entries)
    # Arcs for the four stems, the shared "ings" and "ed" suffixes, and one end-of-word arc.
    assert len(transducer.keys) == 4 + 4 + 2 + 1
    assert not transducer.keys.flags.owndata and not transducer.keys.flags.writeable


@pytest.mark.parametrize("lexicon_words", [0, 30, 100_000])
def test_token_ids_are_independent_of_lexicon_size(spark, lexicon_words):
    docs = make_documents_df(spark, make_edge_case_documents())
    codec = compile_codec(docs, TOKENIZER_JSON, lexicon_words)
    encoded_df = docs.withColumn("ids", codec.encode("text"))
    expected = [
        (doc_id, tuple(ids_of(text)), text or "")
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        collect_sorted_rows(encoded_df.select("doc_id", "ids", codec.decode("ids"))),
        expected,
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    id_lists = [
        [],
        [50256],
        [60_000, 64],
        *np.random.default_rng(0).integers(0, 300, (50, 12)).tolist(),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    codec = compile_codec(make_documents_df(spark, []), TOKENIZER_JSON)
    decoded = [text for (text,) in df.select(codec.decode("ids")).collect()]
    assert decoded == [
        *(
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
        "",
        "a",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert docs.select(compile_codec(docs, TOKENIZER_JSON).encode("text")).first()[
        0
    ] == ids_of("a\ufffdb")


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        BpeRules(word_tokenizer)


def test_round_trip_on_sample(spark, sample):
    expected = [
        (
            doc_id,
            len(ids_of(text)),
            sha256(",".join(map(str, ids_of(text)))),
            sha256(text),
        )
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    ]
    assert_same_rows(collect_sorted_rows(bpe_round_trip(spark, sample)), expected)
