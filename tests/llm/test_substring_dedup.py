import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bordereau.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from bordereau.llm.substring_dedup import (
    DEFAULT_COVER,
    DifferenceCover,
    _aggregate_position_masks,
    _find_duplicate_windows,
    _EmittedRowCache,
    _find_duplicate_anchors,
    drop_repeated_passages,
    remove_repeated_passages,
)
from bordereau.session import clone_session
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    run_sql,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def compute_reference_results(documents, window: int) -> list[tuple]:
    def sort_key(document):
        signed_hash = (xxh64_intdigest(document[1] or "", 42) + 2**63) % 2**64
        return document[0] is None, document[0], signed_hash

    seen, results = set(), {}
    for doc_id, text in sorted(set(documents), key=sort_key):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        retained_words = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            tuple(sorted(removed)),
            retained_words,
        )
    return [results[document] for document in documents]


def assert_matches_brute_force(
    spark, documents, window: int = 20, cover: DifferenceCover = DEFAULT_COVER
) -> None:
    actual = [
        (
            *row[:1],
            row.n_words,
            row.n_removed,
            tuple(n for span in row.removed for n in range(*span)),
            (*split_on_whitespace(row.text),),
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, documents), window, cover
        ).collect()
    ]
    assert_same_rows(actual, compute_reference_results(documents, window))


def test_sample_data_matches_reference_sql(spark, sample):
    rows = collect_sorted_rows(substring_dedup(spark, sample))
    assert_same_rows(rows, run_sql(sample, SUBSTRING_DEDUP_SQL))
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in rows)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())


def test_detects_window_length_duplicates_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    documents = []
    for first_offset, second_offset, length in (
        (a, b, n) for a in range(13) for b in range(13) for n in (19, 20)
    ):
        passage = make_numbered_words(
            f"p{first_offset}-{second_offset}-{length}-", length
        )
        for offset in (first_offset, second_offset):
            documents.append(
                (
                    len(documents),
                    f"{make_numbered_words(f'd{len(documents)}-', offset)} {passage}",
                )
            )
    assert_matches_brute_force(spark, documents)


@pytest.mark.parametrize(
    ("window", "cover"),
    [(20, DEFAULT_COVER), (13, DEFAULT_COVER), (9, DifferenceCover(7, (0, 1, 3)))],
)
def test_overlapping_duplicates_from_two_word_vocabulary_match_brute_force(
    strained_spark, window, cover
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", (5, 1), k=rng.randint(0, 300))) for _ in range(60)
    ]
    assert_matches_brute_force(
        strained_spark, [*enumerate(texts), (99, "a " * 500)], window, cover
    )


@pytest.fixture
def sliced_spark(spark):
    """Return a session that puts each document in its own Arrow batch."""
    return clone_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_duplicates_across_batches_within_task_match_brute_force(sliced_spark, order):
    rng = random.Random(order)
    documents = [
        (n // 2, " ".join(rng.choices("ab", (6, 1), k=rng.randint(0, 120))))
        for n in range(90)
    ]
    documents = sorted(documents + documents[::7], reverse=order == "descending")
    if order == "shuffled":
        rng.shuffle(documents)
    assert_matches_brute_force(sliced_spark, documents)


def test_passage_repeated_in_every_batch_emits_at_most_two_rows_per_key_per_task(
    sliced_spark,
):
    texts_df = sliced_spark.range(0, 64, 1, 2).selectExpr(
        "id AS place", "0L AS twin", f"'{make_numbered_words('w', 40)}' AS text"
    )
    anchors_df = _find_duplicate_anchors(texts_df, 8, DEFAULT_COVER)
    anchored_texts_df = texts_df.join(
        _aggregate_position_masks(anchors_df).hint("broadcast"), ["place", "twin"]
    )
    windows_df = _find_duplicate_windows(anchored_texts_df, 8, 20)
    for emitted_df, rows_per_key in ((anchors_df, 4), (windows_df, 2)):
        assert set(
            collect_sorted_rows(
                emitted_df.where("settled = 0").groupBy("key").count(), "count"
            )
        ) == {(rows_per_key,)}


def test_emitted_row_cache_hits_only_inserted_keys_and_retains_reused_keys():
    cache = _EmittedRowCache(1, slots=4)
    keys = np.arange(-8, 8)
    assert not cache.recall(keys)[0].any()
    cache.note(np.array([-3, 2]), np.array([30, 20]))
    cache.recall(np.array([-3]))
    cache.note(np.arange(100, 120), np.arange(20))
    hit_mask, values = cache.recall(keys)
    assert (keys[hit_mask].tolist(), values[hit_mask].tolist()) == ([-3], [30])


def test_removes_only_repeated_passage_from_text(spark):
    passage = make_numbered_words("w", 25)
    documents = [
        (1, f" kept\n\n{passage}\n"),
        (2, f"Title\n\n{passage}\nlast  line"),
        (3, passage),
        (4, None),
    ]
    docs_df = make_documents_df(spark, documents)
    cleaned_df = drop_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [documents[0], (2, "Title\n\nlast  line"), (3, ""), (4, None)]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "place", "other") == [
        (*row, "place", "other") for row in expected
    ]


def test_rejects_invalid_difference_cover_and_window_shorter_than_period(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(make_documents_df(spark, []), window=12)
