"""Tests for document ingestion. All documents, including malformed ones, are synthetic."""

import json
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from bordereau.ingest import loader
from bordereau.ingest.layout import Layout, TableSpec, declare_fields
from bordereau.ingest.loader import load_documents, load_new_deliveries, read_loaded
from bordereau.ingest.policy_layout import POLICY_LAYOUT
from bordereau.ingest.policy_load import (
    container_path,
    ingest_policy_documents,
    ingest_policy_files,
)
from bordereau.ingest.purge import purge_policy_keys
from bordereau.ingest.quarantine import quarantine_invalid_documents
from bordereau.ingest.shredder import shred
from bordereau.ingest.submissions import (
    SUBMISSION_LAYOUT,
    clean_submission_values,
    ingest_submission_files,
    ingest_submission_metrics,
)
from bordereau.operators.joins import union_by_name
from bordereau.session import with_settings
from bordereau.sources.store import StoredTable
from bordereau.sources.tables import read_table
from tests.support import (
    make_input_df,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
)

ORDERS_LAYOUT = Layout(
    TableSpec("orders", "", declare_fields(text="status", integer="size.width")),
    (TableSpec("items", "items[]", declare_fields(money="price"), "item_no"),),
)


def make_deliveries_df(spark, *documents, first_id=0):
    bodies = [body if isinstance(body, str) else json.dumps(body) for body in documents]
    rows = [
        {"landing_id": landing_id, "body": body}
        for landing_id, body in enumerate(bodies, first_id)
    ]
    return make_input_df(spark, "policy_documents", rows)


def read_stored_rows(spark, target, layout=ORDERS_LAYOUT):
    return {
        p.table.name: collect_sorted_rows(
            read_loaded(spark, layout, target, p.table.name)
        )
        for p in layout.stored_tables
    }


DOCUMENT_HISTORY = (
    {
        "id": 1,
        "status": "new",
        "size": {"width": "3.0"},
        "items": [{"price": 1}, {"price": 2}],
    },
    '{"id": 2, "status"',
    {
        "id": "1",
        "size": {"width": "wide", "depth": {"cm": 4}},
        "it's": [1],
        "items": [{"price": "NaN"}, "stray"],
    },
)


def test_load_upserts_latest_rows_without_deleting(spark, target):
    load_documents(make_deliveries_df(spark, *DOCUMENT_HISTORY), ORDERS_LAYOUT, target)
    orders_df = read_loaded(spark, ORDERS_LAYOUT, target, "orders")
    assert orders_df.columns == [
        "Policy_ref",
        "status",
        "size_width",
        "other_members",
        "landing_id",
    ]
    assert orders_df.collect() == [
        ("1", None, None, {"id": "1", "it's": "[1]", "size": '{"depth":{"cm":4}}'}, 2)
    ]
    assert read_stored_rows(spark, target)["items"] == [
        ("1", 1, None, (), 2),
        ("1", 2, 2, (), 0),
    ]
    quarantine_df = read_loaded(spark, ORDERS_LAYOUT, target, "quarantine")
    assert collect_sorted_rows(
        quarantine_df, "landing_id", "path", "position", "reason", "offending_text"
    ) == [
        (1, "$", 0, "not_an_object", DOCUMENT_HISTORY[1]),
        (2, "items", 2, "not_an_object", "stray"),
    ]


def test_load_is_idempotent_and_independent_of_batching_and_order(spark, target):
    load_documents(
        make_deliveries_df(spark, *DOCUMENT_HISTORY), ORDERS_LAYOUT, f"{target}/at_once"
    )
    for landing_id in (2, 0, 1, 2, 0):
        load_documents(
            make_deliveries_df(
                spark, DOCUMENT_HISTORY[landing_id], first_id=landing_id
            ),
            ORDERS_LAYOUT,
            f"{target}/one_by_one",
        )
    assert (
        load_documents(make_deliveries_df(spark), ORDERS_LAYOUT, f"{target}/one_by_one")
        == []
    )
    assert read_stored_rows(spark, f"{target}/one_by_one") == read_stored_rows(
        spark, f"{target}/at_once"
    )


def test_shuffles_documents_instead_of_exploded_rows(spark):
    orders = [{"id": i % 20, "items": [{"price": i}] * 10} for i in range(40)]
    (shredded_df,) = shred(make_deliveries_df(spark, *orders), ORDERS_LAYOUT)
    assert (shredded_df.count(), count_shuffled_rows(shredded_df)) == (20 * 11, 40)


def test_documents_are_parsed_after_shuffle(spark):
    (shredded_df,) = shred(make_deliveries_df(spark, *DOCUMENT_HISTORY), ORDERS_LAYOUT)
    after_shuffle, before_shuffle = get_query_plan(shredded_df).split("Exchange")
    parsed_document_type = "MapType(StringType,VariantType"
    assert (
        parsed_document_type in after_shuffle
        and parsed_document_type not in before_shuffle
    )


def test_deduplicates_deliveries_across_equivalent_id_encodings(spark):
    id_encodings = [
        '"id": 7',
        '"id": "7"',
        '"id": null, "id": 7',
        '"id": 8, "id": 7',
        '"\\u0069d": 7',
        '"id": 7, "ID": 9',
    ]
    bodies = [
        f'{{{id_encoding}, "status": "{i}"}}'
        for i, id_encoding in enumerate(id_encodings)
    ]
    invalid_bodies = [
        '{"id": 7, "id": null}',
        '{"ID": 7}',
        '[{"id": 7}]',
        '{"id": 7} junk',
        "",
        "null",
    ]
    null_body_df = make_input_df(spark, "policy_documents", [{"landing_id": 1000}] * 2)
    other_documents = [{"id": f"other {i}"} for i in range(300)]
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        (shredded_df,) = shred(
            make_deliveries_df(spark, *bodies, *invalid_bodies, *other_documents).union(
                null_body_df
            ),
            ORDERS_LAYOUT,
        )
    actual_rows = collect_sorted_rows(shredded_df, "policy_ref", "landing_id")
    assert actual_rows[:8] == [
        *((None, landing_id) for landing_id in (6, 7, 8, 9, 10, 11, 1000)),
        ("7", 5),
    ]
    assert len(actual_rows) == 8 + len(other_documents)


def test_hot_key_and_invalid_documents_are_spread_across_partitions_without_changing_results(
    spark, target
):
    hot_key_documents = [
        {"id": "hot", "status": str(n), "items": [{"price": n}] * (3 if n == 7 else 1)}
        for n in range(200)
    ]
    other_documents = [{"id": i} for i in range(100)]
    invalid_documents = ["", "{", {"id": None}] * 50
    null_body_df = make_input_df(spark, "policy_documents", [{"landing_id": 1000}] * 2)
    deliveries_df = make_deliveries_df(
        spark,
        *hot_key_documents,
        *other_documents,
        *invalid_documents,
        *DOCUMENT_HISTORY,
    ).union(null_body_df)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        regular_df, hot_key_df = shred(deliveries_df, ORDERS_LAYOUT)
        assert {ref for (ref,) in collect_sorted_rows(hot_key_df, "policy_ref")} == {
            "hot"
        }
        invalid_partitions_df = regular_df.selectExpr(
            "policy_ref", "spark_partition_id() AS task"
        ).where("policy_ref IS NULL")
        assert len(set(collect_sorted_rows(invalid_partitions_df))) >= 4
        load_documents(deliveries_df, ORDERS_LAYOUT, f"{target}/spread")
    load_documents(deliveries_df, ORDERS_LAYOUT, f"{target}/in_one_task")
    tables = read_stored_rows(spark, f"{target}/spread")
    assert tables == read_stored_rows(spark, f"{target}/in_one_task")
    assert [row[1:3] for row in tables["items"] if row[0] == "hot"] == [
        (1, 199),
        (2, 7),
        (3, 7),
    ]
    assert (len(tables["orders"]), len(tables["quarantine"])) == (101, 153)
    assert StoredTable(spark, f"{target}/spread/orders").folder.count("*.parquet") == 1


def test_json_like_string_adds_no_columns(spark, target):
    load_documents(
        make_deliveries_df(spark, {"id": 1, "status": '{"a": 1}'}, {"no_id": {"b": 2}}),
        ORDERS_LAYOUT,
        target,
    )
    assert read_stored_rows(spark, target)["orders"] == [
        ("1", '{"a": 1}', None, ("1",), 0)
    ]
    assert len(read_loaded(spark, ORDERS_LAYOUT, target, "quarantine").columns) == 8


def test_incremental_load_orders_by_landing_id_and_skips_loaded_deliveries(
    spark, target, monkeypatch
):
    landing_dates = {1: "2025-02-01", 2: "2024-12-01", 3: "2025-03-01", 4: "2025-03-01"}
    deliveries = [
        {
            "landing_id": landing_id,
            "landed_at": landed_at,
            "body": json.dumps({"id": landing_id > 2, "status": landing_id}),
        }
        for landing_id, landed_at in landing_dates.items()
    ]
    loaded_batches = []

    def spy_load_documents(batch_df, *args):
        loaded_batches.append(
            [
                landing_id
                for (landing_id,) in collect_sorted_rows(batch_df, "landing_id")
            ]
        )
        load_documents(batch_df, *args)

    monkeypatch.setattr(loader, "load_documents", spy_load_documents)
    for available_deliveries in (deliveries[:3], deliveries):
        load_new_deliveries(
            make_input_df(spark, "policy_documents", available_deliveries),
            ORDERS_LAYOUT,
            target,
            [date(2025, 1, 1)],
        )
    assert loaded_batches == [[2], [1, 3], [4]]
    assert collect_sorted_rows(
        read_loaded(spark, ORDERS_LAYOUT, target, "orders"), "status"
    ) == [("2",), ("4",)]


@pytest.mark.parametrize(
    ("load", "column", "parent"),
    [
        (ingest_policy_documents, "policy_status", "container-policy/Policy"),
        (ingest_submission_metrics, "status", "submissions"),
    ],
)
def test_reruns_keep_latest_row_and_fully_load_late_and_wide_deliveries(
    spark, book, target, load, column, parent
):
    wide_fields = {f"u{i}": str(i) for i in range(20_001)}
    deliveries = [
        (1, "2025-03-02", {"id": "a"}, "old"),
        (2, "2025-03-01", {"id": "a", "note": "lower"}, "new"),
        (3, "2025-03-01T23:59:59", {"id": "b", "Note": "upper"}, "late"),
        (0, "2025-01-01", {"id": "c", **wide_fields}, "wide"),
    ]
    status_field = "status" if column == "status" else "PolicyStatus"
    rows = [
        {
            "landing_id": n,
            "landed_at": landed_at,
            "body": json.dumps(doc | {status_field: status}),
        }
        for n, landed_at, doc, status in deliveries
    ]
    for row_count, expected in (
        (2, ["new"]),
        (2, ["new"]),
        (4, ["late", "new", "wide"]),
    ):
        policy_rows = [row | {"container": "policy"} for row in rows[:row_count]]
        result_df = load(
            spark,
            book(policy_documents=policy_rows, submission_documents=rows[:row_count]),
            target=target,
        )
        assert [
            status for (status,) in collect_sorted_rows(result_df, column)
        ] == expected
    undeclared_fields = (
        StoredTable(spark, f"{target}/{parent}")
        .read()
        .select("Policy_ref", "other_members")
        .collect()
    )
    assert dict(undeclared_fields) == {
        "a": {"note": "lower"},
        "b": {"Note": "upper"},
        "c": wide_fields,
    }


def test_newly_declared_field_is_backfilled_in_existing_rows(spark, target):
    load_documents(
        make_deliveries_df(spark, {"id": 1, "rush": True}), ORDERS_LAYOUT, target
    )
    evolved_layout = Layout(
        TableSpec(
            "orders", "", ORDERS_LAYOUT.root.columns | declare_fields(flag="rush")
        ),
        ORDERS_LAYOUT.sections,
    )
    load_documents(
        make_deliveries_df(spark, {"id": 2, "rush": True}, first_id=1),
        evolved_layout,
        target,
    )
    orders_df = read_loaded(spark, evolved_layout, target, "orders").selectExpr(
        "Policy_ref", "rush", "other_members.rush"
    )
    assert collect_sorted_rows(orders_df) == [("1", True, None), ("2", True, None)]


def test_json_lines_load_in_order_across_file_splits(spark, tmp_path, target):
    lines = [json.dumps({"id": i % 3, "page_count": i}) for i in range(300)]
    (tmp_path / "batch.jsonl").write_text(
        "\r\n".join([*lines, "", '{"id": 9']), encoding="utf-8-sig"
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = ingest_submission_files(
            spark, str(tmp_path / "batch.jsonl"), target, json_lines=True
        )
    assert collect_sorted_rows(loaded_df, "policy_ref", "page_count") == [
        ("0", 297),
        ("1", 298),
        ("2", 299),
    ]
    assert collect_sorted_rows(
        read_loaded(spark, SUBMISSION_LAYOUT, target, "quarantine"), "offending_text"
    ) == [('{"id": 9',)]
    with pytest.raises(ValueError, match="another kind of source"):
        load_documents(make_deliveries_df(spark, {"id": 1}), SUBMISSION_LAYOUT, target)


def test_rerun_completes_interrupted_load(spark, target, monkeypatch):
    original_merge = loader.merge_distinct

    def fail_on_items_table(table, *args):
        if str(table.folder).endswith("items"):
            raise RuntimeError("stopped")
        original_merge(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loader, "merge_distinct", fail_on_items_table)
        load_documents(
            make_deliveries_df(spark, DOCUMENT_HISTORY[0]), ORDERS_LAYOUT, target
        )
    load_documents(
        make_deliveries_df(spark, DOCUMENT_HISTORY[0]), ORDERS_LAYOUT, target
    )
    row_counts = {
        name: len(rows) for name, rows in read_stored_rows(spark, target).items()
    }
    assert row_counts == {"orders": 1, "items": 2, "quarantine": 0}


@pytest.fixture(scope="module")
def sample_rows(spark, sample_folder, tmp_path_factory):
    """Ingest the sample's `versions` container and return every stored row as (table name, key, values)."""
    target = str(tmp_path_factory.mktemp("tables"))
    ingest_policy_documents(
        spark, str(sample_folder / "sf0.01"), "versions", target, load_cuts=()
    )
    table_dfs = (
        StoredTable(
            spark, f"{container_path(target, 'versions')}/{table_layout.table.name}"
        )
        .read()
        .selectExpr(
            f"'{table_layout.table.name}' AS name",
            f"to_json(struct({', '.join(table_layout.keys)})) AS key",
            "to_json(struct(*)) AS row",
        )
        for table_layout in POLICY_LAYOUT.stored_tables
    )
    return [
        (name, key, json.loads(row))
        for name, key, row in union_by_name(*table_dfs).collect()
    ]


def test_sample_populates_sixty_tables_with_unique_keys(sample_rows):
    assert len({name for name, _, _ in sample_rows} - {"quarantine"}) == 60
    assert len({(name, key) for name, key, _ in sample_rows}) == len(sample_rows)


def collect_leaf_values(value) -> list:
    """Return all non-null leaf values, parsing JSON strings and normalizing numbers to floats and timestamps to dates."""
    if isinstance(value, dict | list):
        return [
            leaf
            for item in (value.values() if isinstance(value, dict) else value)
            for leaf in collect_leaf_values(item)
        ]
    if not isinstance(value, str):
        return [] if value is None else [float(value)]
    try:
        return collect_leaf_values(json.loads(value))
    except ValueError:
        return [re.sub(r"^(\d{4}-\d\d-\d\d)T.*", r"\1", value)]


def deduplicate_by_name(coverages: list[dict]) -> list[dict]:
    return list({coverage["Name"]: coverage for coverage in coverages}.values())


def test_preserves_all_values_from_latest_delivery(sample_folder, sample_rows):
    stored_values = defaultdict(Counter)
    for _, _, row in sample_rows:
        stored_values[row.get("Policy_ref")].update(collect_leaf_values(row))
    latest_bodies_sql = """
        SELECT arg_max(body, landing_id) FROM policy_documents
        WHERE container = 'versions' AND try(body->>'id') IS NOT NULL GROUP BY try(body->>'id')
    """
    documents = [
        json.loads(body)
        for (body,) in run_sql(str(sample_folder / "sf0.01"), latest_bodies_sql)[1]
    ]
    assert len(documents) > 100
    for document in documents:
        # These sections contain values that cannot be cast to their column types and are expected to become null.
        document |= dict.fromkeys(
            ["PolicyRiskAttributes", "TransactionFeesAndTaxes", "Audit"]
        )
        for unit in document["Risks"]["Properties"] or []:
            unit["Coverages"] = deduplicate_by_name(unit.get("Coverages") or [])
        assert (
            not Counter(collect_leaf_values(document)) - stored_values[document["id"]]
        )


def test_ingests_policy_file_with_irregular_sections(spark, tmp_path, target):
    document = {
        "id": "d",
        "TotalPremium": {"AnnualPremium": 5},
        "Payments": [{"Id": "PM1"}],
        "Payplan": [],
        "Agency": {
            "Code": "A",
            "Address": "1 Elm",
            "Products": [{"Type": "T", "Value": "v"}, 4, None],
        },
        "UnderWriter": {"Code": "U"},
        "InsuredAccount": {"Communications": [], "BusinessInfo": {"Locations": None}},
        "TransactionHistory": [
            {"Number": 1, "Type": "a"},
            {"Number": "1.0", "Type": "b"},
        ],
        "Risks": {
            "Properties": [
                {
                    "UnitId": "P1",
                    "Coverages": [{"Name": "A", "Limit": 1}, {"Name": "A", "Limit": 2}],
                },
                {
                    "UnitId": "P2",
                    "PropertyRiskAttributes": {
                        "TIV": 9,
                        "DogDetails": [{"Breed": "x"}],
                    },
                },
                {"Status": "Valid", "Coverages": [{"Name": "A"}]},
            ]
        },
    }
    (tmp_path / "batch.json").write_text(json.dumps([document]), encoding="utf-8-sig")
    summary_df = ingest_policy_files(
        spark, str(tmp_path / "batch.json"), "../policy", target
    )
    assert collect_sorted_rows(summary_df) == [
        ("../policy", "d", None, None, None, 5, 0, 0, 0, 2)
    ]

    def read_rows(table_name, *columns):
        df = read_loaded(
            spark, POLICY_LAYOUT, container_path(target, "../policy"), table_name
        )
        return collect_sorted_rows(df.drop("other_members", "landing_id"), *columns)

    assert read_rows("TotalPremium", "OOSPremium") == [(0,)]
    assert read_rows("Payments", "Id", "Id_member") == [(1, "PM1")]
    assert read_rows("Payplan", "Payplan_Id", "PPDescription") == [(1, None)]
    assert read_rows("Agency") == [("d", "A", None, None)]
    assert read_rows("Agency_Address", "Address_Id", "AddressValue") == [(1, "1 Elm")]
    products = read_rows("Agency_Products", "Product_Id", "Value", "Products")
    assert products == [(1, "v", None), (2, None, "4"), (3, None, None)]
    assert read_rows("UnderWriter_Products") == [("d", 0, None)]
    assert read_rows("InsuredAccount_Communications") == read_rows("Agent") == []
    assert read_rows(
        "InsuredAccount_BussinessInfo_Locations", "InsuredAccount_Id", "Location_Id"
    ) == [(1, 1)]
    assert read_rows("TransactionHistory", "Number", "Type") == [(1, "b")]
    assert read_rows("Risks_Property_Coverages") == [
        ("d", "P1", "A", 2),
        ("d", "P2", None, None),
    ]
    assert read_rows("Risks_Property_PropertyRiskAttributes_DogDetails") == [
        ("d", "P2", 1, "x", None)
    ]
    assert read_rows("quarantine", "path", "position", "reason") == [
        ("Risks.Properties", 3, "missing_unit_id")
    ]


def test_unmapped_fields_and_mistyped_sections_are_preserved(spark, target):
    mistyped_sections = {"Forms": "none", "Transaction": [1], "PolicyCoverages": 3}
    document = {
        "id": "d",
        "Risks": {
            "note": {"a": 1},
            "Properties": [{"UnitId": "P", "Coverages": {"b": 2}}],
        },
    } | mistyped_sections
    load_documents(make_deliveries_df(spark, document), POLICY_LAYOUT, target)
    policy, unit = (
        read_table(spark, target, name).first()
        for name in ("Policy", "Risks_Properties")
    )
    expected = {
        "Risks": '{"note":{"a":1}}',
        "Forms": "none",
        "Transaction": "[1]",
        "PolicyCoverages": "3",
    }
    assert (policy.other_members, unit.other_members) == (
        expected,
        {"Coverages": '{"b":2}'},
    )


def test_with_schedules_creates_property_schedule_tables(spark, book, target):
    body = {
        "id": "d",
        "Risks": {
            "Properties": [
                {"UnitId": "P", "ScheduledPersonalProperty": [{"Item": "ring"}] * 2}
            ]
        },
    }
    source = book(
        policy_documents=[
            {"landing_id": 1, "container": "policy", "body": json.dumps(body)}
        ]
    )
    ingest_policy_documents(spark, source, target=target, with_schedules=True)
    container_dir = container_path(target, "policy")
    scheduled_property_df = read_table(
        spark, container_dir, "Risks_Property_ScheduledPersonalProperty"
    )
    assert collect_sorted_rows(scheduled_property_df) == [
        ("d", "P", 1, ("ring",), 1),
        ("d", "P", 2, ("ring",), 1),
    ]
    assert collect_sorted_rows(
        read_table(spark, container_dir, "Risks_Property_GolfCartCoverageDetails")
    ) == [("d", "P", 1, (), 1)]
    assert collect_sorted_rows(
        read_table(spark, container_dir, "Risks_Properties"), "other_members"
    ) == [((),)]


def test_submission_file_is_cleaned_and_split_into_tables(spark, tmp_path, target):
    document = {
        "id": 9,
        "status": "nan",
        "processing_seconds": "Infinity",
        "tags": [],
        "notes": [],
    }
    (tmp_path / "batch.json").write_text(
        json.dumps([document | {"manual_added_fields": ["roof"]}])
    )
    ingest_submission_files(spark, str(tmp_path / "batch.json"), target)
    submissions_df = read_loaded(spark, SUBMISSION_LAYOUT, target, "submissions")
    assert "manual_added_fields" not in submissions_df.columns
    assert collect_sorted_rows(
        submissions_df, "status", "processing_seconds", "tags", "other_members"
    ) == [(None, None, None, ())]
    assert read_stored_rows(spark, target, SUBMISSION_LAYOUT)["manual_added_fields"][0][
        :3
    ] == ("9", 1, "roof")


def test_all_null_columns_are_dropped(spark, book, target):
    body = json.dumps(
        {"id": 1, "status": "NaN", "page_count": 2, "tags": ["a"], "archived_on": None}
    )
    source = book(
        submission_documents=[
            {"landing_id": 1, "landed_at": "2025-01-05", "body": body}
        ]
    )
    clean_submission_values(spark, source, target)
    cleaned_df = StoredTable(spark, f"{target}/clean_submissions").read()
    assert set(cleaned_df.columns) == {
        "landing_id",
        "policy_ref",
        "load_month",
        "page_count",
        "tags",
    }
    assert collect_sorted_rows(cleaned_df, "page_count", "tags") == [(2, ("a",))]


def test_every_delivery_is_accepted_or_quarantined(spark, sample_folder, target):
    source = str(sample_folder / "sf0.01")
    quarantine_invalid_documents(spark, source, target)
    accepted_rows = collect_sorted_rows(
        StoredTable(spark, f"{target}/accepted_deliveries").read(), "landing_id", "body"
    )
    errors_df = StoredTable(spark, f"{target}/document_faults").read()
    rejected_rows = collect_sorted_rows(
        errors_df.where("path = '$'"), "landing_id", "offending_text"
    )
    assert rejected_rows
    assert (
        sorted(accepted_rows + rejected_rows)
        == run_sql(source, "SELECT landing_id, body FROM policy_documents ORDER BY 1")[
            1
        ]
    )


def test_purge_is_idempotent(spark, book, target):
    source = book(
        policy_versions=[
            {"policy_ref": "a", "policy_status": "Submission Declined"},
            {"policy_ref": "b"},
        ],
        vehicles=[{"policy_ref": ref} for ref in "aab"],
    )
    summary_columns = ("table_name", "rows_removed", "rows_after")
    first_run_df, second_run_df = (
        purge_policy_keys(spark, source, target).where("rows_before > 0")
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df, *summary_columns) == [
        ("policy_versions", 1, 1),
        ("vehicles", 2, 1),
    ]
    assert collect_sorted_rows(second_run_df, *summary_columns) == [
        ("policy_versions", 0, 1),
        ("vehicles", 0, 1),
    ]
