from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bordereau.llm.corpus import read_documents
from bordereau.llm.manifest import Manifest, compute_root_from_proof, write_manifest
from bordereau.llm.queries import manifest_audit
from bordereau.llm.veb_layout import node_address
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    read_rows,
    sha256,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_leaf_hash(
    doc_id=None, text=None, lang=None, source=None, n_chars=None
) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree level by level, and return its root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            first_sibling = node_index - node_index % fanout
            proof.append(
                (
                    "".join(nodes[first_sibling:node_index]),
                    "".join(nodes[node_index + 1 : first_sibling + fanout]),
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ], leaves_per_node * fanout
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    """Return the document id, leaf hash, subroot, root and inclusion proof for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(*row))
    ):
        rows_by_lang[row[2]].append(row)
    groups = [
        rows_by_lang[lang]
        for lang in sorted(
            rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [
        build_reference_tree([compute_leaf_hash(*row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], compute_leaf_hash(*row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_recursive_order(
    fanout: int, levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    bottom_roots = range(index * fanout**top_levels, (index + 1) * fanout**top_levels)
    bottom_nodes = (
        node
        for root in bottom_roots
        for node in compute_recursive_order(
            fanout, levels - top_levels, depth + top_levels, root
        )
    )
    return [*compute_recursive_order(fanout, top_levels, depth, index), *bottom_nodes]


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (2, 4), (2, 7), (3, 5), (8, 4)])
def test_node_addresses_follow_van_emde_boas_order(fanout, levels):
    order = compute_recursive_order(fanout, levels)
    assert [
        node_address(fanout, levels, depth, np.array(index)) for depth, index in order
    ] == list(range(len(order)))


def test_sample_matches_reference_merkle_tree(spark, sample):
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            sha256("".join(map("".join, proof))),
            root,
            True,
            "intact",
        )
        for doc_id, leaf, subroot, root, proof in build_reference_manifest(
            read_rows(sample, "documents", *DOCUMENT_SCHEMA.names)
        )
    ]
    assert_same_rows(collect_sorted_rows(manifest_audit(spark, sample)), expected)


def test_edge_cases_across_multiple_tiers_match_reference_merkle_tree(
    strained_spark, corpus, target
):
    langs = [None, "", "é", "z", "=", *["en"] * 9]
    rows = [
        (doc_id, text, langs[i % 14])
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    rows += [(7, "copy", "en")] * 60 + [
        (doc_id, "", f"size {size}")
        for size in (1, 2, 3, 4, 9, 10)
        for doc_id in range(size)
    ]
    docs = read_documents(strained_spark, corpus(rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )
    manifest = write_manifest(docs, target, fanout=3, block_height=2)
    assert (manifest.header.lower_tiers, manifest.header.upper_tiers) == (3, 2)
    assert_same_rows(
        collect_sorted_rows(manifest.audit(docs)),
        [(*row, row[3], True, "intact") for row in build_reference_manifest(rows, 3)],
    )


def test_audit_reports_changes_and_single_proof_can_be_fetched(spark, corpus, target):
    rows = [
        (1, "same", "en"),
        (2, "before", "en"),
        (3, "lost", "de"),
        (4, None, None),
        (5, "twice", "de"),
    ]
    write_manifest(read_documents(spark, corpus(rows)), target)
    manifest = Manifest(spark, target)
    modified_df = read_documents(
        spark,
        corpus([rows[0], (2, "after", "en"), (4, ""), rows[4], rows[4], (6, "new")]),
    )
    assert collect_sorted_rows(
        manifest.audit(modified_df), "doc_id", "status", "verified"
    ) == [
        (1, "intact", True),
        (2, "altered", False),
        (3, "missing", False),
        (4, "altered", False),
        (5, "intact", True),
        (5, "unlisted", False),
        (6, "unlisted", False),
    ]
    proof_df = manifest.prove(manifest.entries().where("doc_id = 3"))
    assert collect_sorted_rows(
        proof_df.select(compute_root_from_proof("leaf", "proof"))
    ) == [(manifest.header.root,)]
    german_subroot = sha256(compute_leaf_hash(*rows[2]) + compute_leaf_hash(*rows[4]))
    assert collect_sorted_rows(manifest.subroots())[:2] == [
        (None, compute_leaf_hash(4)),
        ("de", german_subroot),
    ]


def test_root_of_single_leaf_tree_equals_leaf_hash(spark, corpus):
    leaf = compute_leaf_hash(1, "é")
    assert leaf == sha256("1:1---2:é")
    (audit_row,) = collect_sorted_rows(manifest_audit(spark, corpus([(1, "é")])))
    assert audit_row == (1, leaf, leaf, leaf, sha256(""), leaf, True, "intact")
