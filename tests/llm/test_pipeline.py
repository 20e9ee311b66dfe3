"""End-to-end pipeline tests and checks shared by all queries. The insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bordereau.llm import queries
from bordereau.llm.corpus import read_documents
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

PIECE_SCHEMA = "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.exact_dedup: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.packed_pieces: PIECE_SCHEMA,
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.token_store_round_trip: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double,audited_recall:double",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.simhash_classes: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.manifest_audit: "doc_id:bigint,leaf:string,subroot:string,root:string,proof_sha256:string,"
    "folded_root:string,verified:boolean,status:string",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.ranked_documents: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    corpus_pipeline.run: f"{PIECE_SCHEMA},ids:binary",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, corpus, query):
    result_df = query(spark, corpus())
    assert (
        result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        and result_df.collect() == []
    )


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, corpus, tmp_path, word_ids
):
    clean = {n: generate_text(n, 60).replace(" ", "\n ", 3) for n in range(100)} | {
        100: generate_text(100, 4000)
    }
    toxic = {n: f"{generate_text(n, 40)} you stupid idiot" for n in range(200, 230)}
    passage = " ".join(clean[100].split()[500:560])
    duplicates = {
        300: clean[3].replace(" ", "\t"),
        301: clean[100] + " more",
        302: f"own words {passage} own end",
    }
    texts = clean | toxic | duplicates
    labels = [(n, int(n in toxic)) for n in clean | toxic]
    source = corpus(
        [(n, text, "xx", "made up", len(text)) for n, text in texts.items()],
        labels=labels,
    )

    expected = {
        "toxicity": clean | duplicates,
        "exact_dedup": clean | {n: duplicates[n] for n in (301, 302)},
        "simhash_dedup": clean | {302: duplicates[302]},
        "substring_dedup": clean | {302: "own words own end"},
    }
    docs_df = read_documents(spark, source)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, source).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert collect_sorted_rows(docs_df) == [
            (n, text, "xx", "made up", len(text)) for n, text in expected[name].items()
        ]

    chunks = collect_sorted_rows(
        corpus_pipeline.run(spark, source, str(tmp_path / "run")),
        "doc_id",
        "start",
        "ids",
    )
    expected_ids = [
        token_id
        for text in expected["substring_dedup"].values()
        for token_id in (*word_ids(text), 1)
    ]
    assert b"".join(ids for _, _, ids in chunks) == pack_token_ids(expected_ids)
    sequences = corpus_pipeline.training_sequences(
        spark, source, str(tmp_path / "run")
    ).collect()
    assert sum(row.tokens for row in sequences) == len(expected_ids) and {
        len(row.ids) for row in sequences
    } == {4 * 2048}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_conflicting_columns_on_edge_case_rows(
    spark, corpus, name
):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, corpus(make_edge_case_documents())
    )
    assert result_df.dtypes == docs_df.dtypes
    assert {row[2:] for row in result_df.collect()} == {tuple(docs_df.columns[2:])}


PASSAGE = generate_text(7, 30)
EDGE_CASE_ROWS = [
    (3, None),
    (2, ""),
    (None, " "),
    (5, "A b"),
    (5, "A b"),
    (4, "a  b"),
    (None, PASSAGE),
    (9, PASSAGE),
]
EXPECTED_RETAINED_ROWS = {
    "toxicity": EDGE_CASE_ROWS,
    "exact_dedup": [(2, ""), (None, " "), (5, "A b"), (4, "a  b"), (9, PASSAGE)],
    "simhash_dedup": [(2, ""), (4, "a  b"), (9, PASSAGE)],
    "substring_dedup": [*EDGE_CASE_ROWS[:6], (None, ""), (9, PASSAGE)],
}


@pytest.mark.parametrize("name", EXPECTED_RETAINED_ROWS)
def test_each_stage_retains_expected_edge_case_rows(strained_spark, corpus, name):
    docs_df = make_documents_df(strained_spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", F.array(F.lit("no length"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        strained_spark, docs_df, corpus(EDGE_CASE_ROWS)
    )
    expected = [(*row, ("no length",)) for row in EXPECTED_RETAINED_ROWS[name]]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "text", "n_chars"), expected
    )


def test_rerun_resumes_after_last_completed_stage(spark, corpus, target, monkeypatch):
    calls = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        return name, lambda _, docs_df, __: calls.append(name) or docs_df.where(
            condition
        )

    source = corpus([(1, "a"), (2, "b"), (3, "c")])
    stages = [
        make_filter_stage("a", "doc_id > 1"),
        make_filter_stage("b", "raise_error('stop') IS NULL"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run(spark, source, target)
    stages[1] = make_filter_stage("b", "doc_id < 3")
    assert collect_sorted_rows(corpus_pipeline.run(spark, source, target), "text") == [
        ("b",)
    ] and calls == ["a", "b", "b"]
