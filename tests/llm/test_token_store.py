import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from bordereau.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from bordereau.llm.queries import token_store_round_trip
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.token_store import TokenStore, read_store_keys, write_token_store
from bordereau.session import with_settings
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("keys", [0, 1, 2, 3, 10, 1000, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    first_hashes, second_hashes = np.random.default_rng(keys).integers(
        0, 2**64, (2, keys), np.uint64
    )
    pilots = find_pilots(first_hashes, second_hashes)
    assert sorted(
        compute_slots(
            first_hashes,
            second_hashes,
            pilots[compute_buckets(first_hashes, keys)],
            keys,
        )
    ) == list(range(keys))


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.uint64([1, 1]), np.uint64([2, 2]))


def test_sample_data_round_trips_and_shards_hold_raw_token_ids_in_order(
    spark, sample, word_ids, target
):
    documents = sorted(read_rows(sample, "documents", "doc_id", "text"))
    encoded = [[*word_ids(text), 2] for _, text in documents]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (n, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (n, _), start, ids in zip(documents, starts, encoded)
    ]
    assert (
        collect_sorted_rows(token_store_round_trip(spark, sample, target)) == expected
    )
    payload = b"".join(
        file.read_bytes() for file in sorted(Path(target).glob("payload/*.ids"))
    )
    assert payload == np.concatenate(encoded).astype("<u2").tobytes()


def test_fetch_finds_keys_across_shards_and_index_partitions_and_skips_unknown_keys(
    spark, word_tokenizer, word_ids, target
):
    texts = {3 * n: generate_text(n, n % 30) for n in range(300)}
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        write_token_store(
            make_documents_df(spark, texts.items()),
            word_tokenizer,
            70_000,
            target,
            1000,
            keys_per_part=10,
        )
    store = TokenStore.open(spark, target)
    assert (store.id_bytes, store.parts) == (4, 30) and len(
        list(Path(target).glob("payload/*.ids"))
    ) > 5
    fetched_df = store.fetch(spark.range(-50, 1000, 2).toDF("doc_id"))
    expected = [
        (doc_id, pack_token_ids([*word_ids(text), 70_000]))
        for doc_id, text in texts.items()
        if doc_id % 2 == 0
    ]
    assert collect_sorted_rows(fetched_df, "doc_id", "ids") == expected


def test_interrupted_write_leaves_no_shard_and_retries_are_idempotent(tmp_path):
    (tmp_path / "payload").mkdir()
    store = TokenStore(tmp_path.as_uri(), id_bytes=2, parts=1)
    batches = [
        (pa.array([n]), RaggedArray.of_lengths(np.uint32([n, 2]), [2])) for n in (7, 8)
    ]
    next(store._write_shards(0, batches, 100))
    assert not list(tmp_path.glob("payload/*.ids"))
    assert list(store._write_shards(0, batches, 100)) == list(
        store._write_shards(0, batches, 100)
    )
    assert [file.read_bytes() for file in tmp_path.glob("payload/*.ids")] == [
        np.uint16([7, 2, 8, 2]).tobytes()
    ]


def test_stores_all_edge_case_rows(spark, word_tokenizer, word_ids, target):
    store = write_token_store(
        make_documents_df(spark, make_edge_case_documents()), word_tokenizer, 2, target
    )
    rows = sorted(
        store.fetch(read_store_keys(spark, target)).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(r.doc_id, r.ids) for r in rows],
        [(n, pack_token_ids([*word_ids(t), 2])) for n, t in make_edge_case_documents()],
    )
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) // 4 for row in rows[:-1]), initial=0)
    )
    assert [(row.doc_id, row.occurrence) for row in (rows[0], *rows[-2:])] == [
        (-5, 1),
        (None, 1),
        (None, 2),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, []), word_tokenizer, 2, target)
