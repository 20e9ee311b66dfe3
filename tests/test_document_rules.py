"""Tests for JSON body validation and traversal. All documents, including malformed ones, are synthetic."""

import json
import re
from pathlib import Path

import pytest

from bordereau.jobs import JOBS
from bordereau.quality import documents
from bordereau.session import clone_session
from tests.support import get_query_plan, collect_sorted_rows, count_shuffled_rows

# Has duplicate keys at the top level, in a section that jobs select, and in one that most jobs do not.
DUPLICATE_KEYS_JSON = """{
    "id": "first", "id": "d", "PolicyNumber": "AVHO1", "status": "a", "status": "b",
    "InsuredAccount": {"FirstName": "Al", "FirstName": "Bo"},
    "Risks": {"note": 1, "note": 2, "Properties": [{"UnitId": "P0", "UnitId": "P1"}]},
    "Payplan": [{"IsSelected": 0, "IsSelected": 1}], "Forms": [{"Code": "x", "Code": "FASTFEE"}],
    "Agency": {"Code": "A", "Code": "B", "Products": [1]}, "UnderWriter": {"Code": 1, "Code": 2},
    "FeesAndTaxes": [{"Code": "F", "Code": "G"}], "reviewer": {"team": "x", "team": "y"},
    "Transaction": {"Status": "Voided", "Status": "Committed", "Date": "2025-01-02", "EffectiveDate": "2025-01-02"},
    "total_green_fields_detailed": [{"field": "e", "field": "f"}]
}"""
EXPECTED_LAST_VALUES = {
    "flatten_insured_accounts": {"policy_ref": "d", "firstname": "Bo"},
    "shred_payplan_installments": {"is_selected": True},
    "shred_mixed_arrays": {"value": "1"},
    "shred_scalar_arrays": {"element_id": 0},
    "shred_property_coverages": {"property_id": "P1"},
    "expand_sibling_arrays": {"form_code": "FASTFEE"},
    "align_drifted_types": {"policy_ref": "d"},
    "upsert_with_new_columns": {"code": "G"},
    "home_premium_from_documents": {"agency_code": "B"},
    "ingest_policy_documents": {"policy_ref": "d", "property_rows": 1},
    "ingest_submission_metrics": {
        "policy_ref": "d",
        "status": "b",
        "reviewer_team": "y",
    },
    "patch_merge_submissions": {"status": "b", "reviewer_team": "y"},
    "submission_field_accuracy": {"field": "f"},
    "find_text_in_documents": {"path": "Forms[].Code"},
    "stream_document_upserts": {"policy_ref": "d"},
}


def write_landed_documents(book, *bodies: str) -> str:
    rows = [
        {"landing_id": n, "landed_at": f"2025-01-{n:02d}", "body": body}
        for n, body in enumerate(bodies, 1)
    ]
    return book(
        policy_documents=[row | {"container": "versions"} for row in rows],
        submission_documents=rows,
    )


@pytest.mark.parametrize("job", EXPECTED_LAST_VALUES)
def test_duplicate_json_key_resolves_to_last_value_in_any_session(spark, book, job):
    result_df = JOBS[job](
        spark.newSession(), write_landed_documents(book, DUPLICATE_KEYS_JSON)
    )
    assert collect_sorted_rows(result_df, *EXPECTED_LAST_VALUES[job]) == [
        tuple(EXPECTED_LAST_VALUES[job].values())
    ]


def test_quarantines_only_malformed_bodies_including_envelope_injections(spark, book):
    injection_bodies = [
        '{"id":"x"}],"closed":true} junk',
        '{"id":"x"}],"seal":"0"} junk',
        '{"id":"x"}],"other":[{"id":"y"}',
    ]
    source = write_landed_documents(
        book, DUPLICATE_KEYS_JSON, *injection_bodies, '1],"values":[{"id":"y"}'
    )
    quarantined_rows = collect_sorted_rows(
        JOBS["quarantine_invalid_documents"](spark.newSession(), source),
        "landing_id",
        "reason",
    )
    assert quarantined_rows == [
        (landing_id, "not_an_object") for landing_id in (2, 3, 4, 5)
    ]
    assert collect_sorted_rows(
        JOBS["document_schema_drift"](spark, source).select("deliveries").distinct()
    ) == [(1,)]


def test_schema_drift_counts_occurrences_and_deliveries_per_type(spark, book):
    bodies = (
        '{"id":1,"a":[{"b":"1"},{"b":"x"},[],null],"c":{}}',
        '{"id":"2","a":[{"b":true}],"a[].b":false}',
    )
    source = write_landed_documents(book, *bodies)
    drift_df = JOBS["document_schema_drift"](spark, source).selectExpr(
        "*", "day(first_seen)", "day(last_seen)"
    )
    assert collect_sorted_rows(drift_df.drop("first_seen", "last_seen")) == [
        ("a", "array", 2, 2, 1, 2),
        ("a[]", "array", 1, 1, 1, 1),
        ("a[]", "null", 1, 1, 1, 1),
        ("a[]", "object", 3, 2, 1, 2),
        ("a[].b", "boolean", 2, 1, 2, 2),
        ("a[].b", "string", 2, 1, 1, 1),
        ("c", "object", 1, 1, 1, 1),
        ("id", "number", 1, 1, 1, 1),
        ("id", "string", 1, 1, 2, 2),
    ]


def test_handles_deep_nesting_escapes_and_lone_surrogate(spark, book):
    nested_value = ["FASTFEE", "FASTFEE FASTFEE"]
    for _ in range(20):
        nested_value = {"n": nested_value}
    escaped_body = r'{"id":"x","\ud83d":1,"FASTFEE":"fastfee","e":"\u0046ASTFEE"}'
    source = write_landed_documents(
        book, json.dumps({"id": 1, **nested_value}), escaped_body
    )
    deepest_path = ".".join("n" * 20) + "[]"
    assert collect_sorted_rows(JOBS["find_text_in_documents"](spark, source)) == [
        (1, deepest_path, "1", 2),
        (2, "e", "x", 1),
    ]
    drift_rows = collect_sorted_rows(
        JOBS["document_schema_drift"](spark, source), "path", "json_type", "occurrences"
    )
    assert len(drift_rows) == 21 + 5 and {
        (deepest_path, "string", 2),
        ("?", "number", 1),
    } < set(drift_rows)


def test_double_overflow_is_typed_as_number_at_any_depth(spark, book):
    body = '{"id":1,"top":1e999,"n":' + '{"n":' * 10 + "1e999" + "}" * 11
    drift_df = JOBS["document_schema_drift"](
        spark, write_landed_documents(book, body)
    ).where("json_type != 'object'")
    assert collect_sorted_rows(drift_df, "json_type") == [("number",)] * 3


def test_schema_drift_scales_tasks_with_input_size_and_aggregates_before_shuffle(
    spark, book, monkeypatch
):
    body = json.dumps({"id": 1} | {f"member_{n}": n for n in range(19)})
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    rows = [
        {"landing_id": n // 2, "landed_at": "2025-01-01", "body": body}
        for n in range(100 * num_tasks)
    ]
    source = book(policy_documents=rows)
    materialized_dfs = []
    original_materialize = documents.materialize_sized
    monkeypatch.setattr(
        documents,
        "materialize_sized",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    bytes_per_task = (
        Path(source, "policy_documents.parquet").stat().st_size // num_tasks
    )
    drift_df = JOBS["document_schema_drift"](
        clone_session(spark, {"spark.bordereau.walkBytes": str(bytes_per_task)}), source
    )
    assert (
        collect_sorted_rows(drift_df, "occurrences", "deliveries")
        == [(len(rows), len(rows) // 2)] * 20
    )
    (counts_df,) = materialized_dfs
    assert count_shuffled_rows(counts_df) <= 2 * len(rows) + 20 * num_tasks
    assert (
        int(
            re.search(
                r"hashpartitioning\(landing_id#\w+, (\d+)\)", get_query_plan(counts_df)
            )[1]
        )
        >= num_tasks
    )


def test_delivery_is_counted_once_when_path_occurs_at_two_depths(spark, book):
    path = ".".join("k" * 9)
    nested_json = '"k": {' * 8 + '"k": 1' + "}" * 8
    source = write_landed_documents(
        book, f'{{"id": 1, "{path}": 2, {nested_json}}}', f'{{"id": 2, {nested_json}}}'
    )
    drift_df = JOBS["document_schema_drift"](spark, source).where(
        "json_type = 'number'"
    )
    assert collect_sorted_rows(drift_df, "path", "occurrences", "deliveries") == [
        ("id", 2, 2),
        (path, 3, 2),
    ]
