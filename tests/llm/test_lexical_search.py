import math
import re
from collections import Counter

import pytest

from bordereau.llm import lexical_search
from bordereau.llm.lexical_search import TERM_PATTERN, rank_documents
from bordereau.llm.queries import RANKED_DOCUMENTS_SQL, ranked_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))


def rank_by_brute_force(
    documents: list[tuple], queries: list[tuple], top_k: int
) -> list[tuple]:
    doc_terms = [
        (doc_id, terms) for doc_id, text in documents if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)

    def compute_score(terms: Counter, query_terms: set[str]) -> int:
        length_norm = 10 + 90 * terms.total() * num_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            for term in query_terms
        )

    rows = []
    for item_id in {item_id for item_id, _ in queries}:
        query_terms = {
            term
            for other_id, text in queries
            if other_id == item_id
            for term in count_terms(text)
        }
        top_hits = sorted(
            (-compute_score(terms, query_terms), doc_id is None, doc_id)
            for doc_id, terms in doc_terms
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_hits, 1)
            if neg_score
        ]
    return rows


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        collect_sorted_rows(ranked_documents(spark, sample)),
        run_sql(sample, RANKED_DOCUMENTS_SQL),
    )


def test_score_matches_hand_computed_value(spark, corpus):
    source = corpus(
        [(1, "Red red-fox"), (2, "fox"), (3, "...")], benchmark=[(7, "RED, red!")]
    )
    # Two documents with four terms in total: the IDF is floor(1000 ln 2), and the length norm is 10 + 135.
    assert collect_sorted_rows(ranked_documents(spark, source)) == [
        (7, 1, 1, 693 * (2 * 10**9 // (2000 + 8 * 145)))
    ]


@pytest.mark.parametrize(
    "index_bytes", [10**6, 2500], ids=["one block", "several blocks"]
)
def test_edge_cases_and_many_ties_match_brute_force(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(lexical_search, "_TILE_CELLS", 300)
    monkeypatch.setattr(lexical_search, "_HEAPS_PER_MERGE", 2)
    documents = [
        *make_edge_case_documents(),
        *((1000 - n // 2, "tied copy") for n in range(90)),
        (None, "tied copy"),
    ]
    documents += [(None, "rare"), (2**63 - 1, "rare"), (-(2**63), "rare")]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(3, 200)),
        (51, "Tied"),
        (51, "copy tied"),
        (None, "rare"),
        (52, "zz"),
    ]
    queries_df = make_documents_df(spark, queries).withColumnRenamed(
        "doc_id", "item_id"
    )
    ranked_df = rank_documents(
        make_documents_df(spark, documents), queries_df, top=5, index_bytes=index_bytes
    )
    assert_same_rows(
        collect_sorted_rows(ranked_df), rank_by_brute_force(documents, queries, 5)
    )


def test_term_in_nearly_every_document_has_zero_idf(spark, corpus):
    assert ranked_documents(
        spark,
        corpus([(doc_id, "the") for doc_id in range(600)], benchmark=[(1, "the")]),
    ).isEmpty()


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ... ")]])
def test_corpus_without_terms_returns_no_hits(spark, corpus, documents):
    assert ranked_documents(spark, corpus(documents, benchmark=[(1, "word")])).isEmpty()
