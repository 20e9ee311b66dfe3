"""Test cases for jobs that process landed JSON documents, including malformed ones. All data is synthetic."""

import json

from tests.worked import JobTestCase, make_code_list, table

PROPERTIES = [
    {"UnitId": "P1", "Coverages": [{"Name": "Dropped", "Limit": 4}]},
    {
        "UnitId": "P1",
        "Status": "Valid",
        "Address": {"State": "AV", "Postalcode": "01"},
        "PropertyRiskAttributes": {
            "TIV": 500,
            "YearBuilt": "old",
            "DogDetails": [{}, {}],
        },
        "Coverages": table(
            "Name Limit", ("CoverageA", 1), ("CoverageA", 200), ("CoverageB", 30)
        ),
    },
    {"UnitId": "P2"},
    {"Status": "Valid"},
]
ORIGINAL_DOCUMENT = {
    "id": 7,
    "PolicyNumber": "AVHO1",
    "PolicyStatus": "Quote",
    "EffectiveDate": "2025-01-01T00:00:00",
    "TotalPremium": {"AnnualPremium": 900},
    "Transaction": {
        "Number": 1,
        "Type": "Cancellation",
        "PremiumType": "Flat",
        "Status": "Committed",
        "Date": "2025-01-31T23:30:00-05:00",
        "EffectiveDate": "2025-02-10",
    },
    "TransactionTotalPremium": {"AnnualPremium": 900, "EffectivePremium": "-800.5"},
    "FeesAndTaxes": table(
        "Code Amount AnnualAmount IsOverride", ("A", 1, 2, True), ("FASTFEE", "4", 8)
    ),
    "InsuredAccount": {
        "FirstName": "Zoë",
        "Address": {"Postalcode": "01"},
        "CreditScore": {"Score": "n/a"},
    },
    "Payplan": [
        {
            "PPDescription": "Two",
            "Installments": table(
                "Date DownPay", ("2025-02-01T00:00", 3), ("2025-02-30",)
            ),
        },
        {"PPDescription": "Full", "IsSelected": True, "DownPaymentAmount": 5},
    ],
    "Agency": {"Code": "A1", "Products": [{"Type": "T", "Value": "v"}, 417, None]},
    "ExtraEmails": ["a@example.test", None],
    "UnderWriter": {"Code": "U"},
    "Forms": [{"Code": "F1"}, {"Code": "F2"}],
    "Claims": [{"Cause": "Hail", "Amount": 9}],
    "Underwriting": [{}, "stray"],
    "Risks": {"Properties": PROPERTIES},
    "PolicyRiskAttributes": {
        "EndorsementCount": "2.0",
        "CurrentPolicyBalance": "NaN",
        "IsNonRenewal": "True",
        "OriginalInceptionDate": "2020-01-01T00:00",
    },
    "Audit": {"LastUpdatedOn": "2025-01-01 01:00:00+02:00"},
}
CORRECTED_DOCUMENT = {
    "id": "7",
    "PolicyNumber": "AVHO2",
    "PolicyStatus": "Policy Cancelled",
    "TotalPremium": {},
    "FeesAndTaxes": [
        {"Code": "B", "Amount": "NaN", "AnnualAmount": 16, "IsProRated": False}
    ],
}


def make_landed_rows(*deliveries: tuple, **defaults) -> list[dict]:
    serialized_rows = [
        (landed_at, json.dumps(body) if isinstance(body, dict) else body)
        for landed_at, body in deliveries
    ]
    return table(
        "landing_id landed_at body",
        *((landing_id, *row) for landing_id, row in enumerate(serialized_rows, 1)),
        **defaults
    )


def make_policy_tables(*deliveries: tuple, container: str = "versions") -> dict:
    return {"policy_documents": make_landed_rows(*deliveries, container=container)}


SINGLE_DELIVERY_TABLES = make_policy_tables(("2024-10-05", ORIGINAL_DOCUMENT))
HISTORY_TABLES = make_policy_tables(
    ("2024-10-05T03:00", ORIGINAL_DOCUMENT),
    ("2025-02-01T12:00", CORRECTED_DOCUMENT),
    ("2025-02-02", '{"id": 8'),
    ("2025-02-03", {"id": None}),
    ("2025-02-04T01:00", " "),
)
HOME_DOCUMENT = {
    "PolicyStatus": "Active",
    "EffectiveDate": "2025-07-15T09:00",
    "ExpirationDate": "2025-07-16",
}
HOME_TABLES = {
    "code_lists": make_code_list("INACTIVE_STATUS", "Expired")
} | make_policy_tables(
    ("2025-01-01", HOME_DOCUMENT | {"id": 1, "Risks": {"Properties": PROPERTIES}}),
    ("2025-01-02", HOME_DOCUMENT | {"id": 1, "PolicyNumber": "AVHO1"}),
    (
        "2025-01-03",
        HOME_DOCUMENT
        | {
            "id": 2,
            "Risks": {"Properties": [PROPERTIES[1], PROPERTIES[1] | {"UnitId": "P9"}]},
        },
    ),
    (
        "2025-01-04",
        HOME_DOCUMENT
        | {"id": 2, "Risks": {"Properties": [{"UnitId": "P9", "Status": "Valid"}]}},
    ),
    (
        "2025-01-05",
        HOME_DOCUMENT
        | {
            "id": 3,
            "Risks": {"Properties": PROPERTIES},
            "ExpirationDate": "2025-07-15",
        },
    ),
    (
        "2025-01-06",
        HOME_DOCUMENT
        | {"id": 4, "Risks": {"Properties": PROPERTIES}, "PolicyStatus": "Expired"},
    ),
    container="policy",
)
DUPLICATE_FIELDS = [{"field": "a"}] * 3
SUBMISSION_TABLES = {
    "submission_documents": make_landed_rows(
        (
            "2024-12-01",
            {
                "id": 1,
                "status": "new",
                "page_count": 3,
                "total_green_fields_detailed": DUPLICATE_FIELDS,
            },
        ),
        (
            "2024-12-02",
            {
                "id": 2,
                "status": "NaN",
                "processing_seconds": 1.5,
                "manual_added_fields": ["b", "b"],
            },
        ),
        (
            "2025-01-01",
            {
                "id": "1",
                "status": "nan",
                "tags": [],
                "processing_seconds": "Infinity",
                "reviewer": {"team": ""},
                "total_green_fields_detailed": [{"field": "b"}, {"field": "b"}],
                "total_modified_green_fields_detailed": [{"field": "b"}],
            },
        ),
    )
}

CASES = {
    "flatten_insured_accounts": JobTestCase(
        HISTORY_TABLES,
        [(1, "7", "Zoë", "01", None)],
        "landing_id policy_ref firstname address_postalcode creditscore_score",
    ),
    "shred_payplan_installments": JobTestCase(
        HISTORY_TABLES,
        [
            (1, "7", 1, 1, "Two", None, None, "2025-02-01", 3),
            (1, "7", 1, 2, "Two", None, None, None, None),
            (1, "7", 2, None, "Full", True, 5, None, None),
            (2, "7", 1, None, None, None, None, None, None),
        ],
    ),
    "shred_mixed_arrays": JobTestCase(
        HISTORY_TABLES,
        [
            ("Agency", 1, True, "T", "v"),
            ("Agency", 2, False, None, "417"),
            ("Agency", 3, False, None, None),
        ],
        "parent element_id is_object type value",
    ),
    "shred_scalar_arrays": JobTestCase(
        HISTORY_TABLES,
        [
            ("ExtraEmails", 1, "a@example.test"),
            ("ExtraEmails", 2, None),
            ("UnderWriter_Products", 0, None),
        ],
        "child element_id value",
    ),
    "shred_property_coverages": JobTestCase(
        HISTORY_TABLES,
        [
            (1, "7", "P1", "CoverageA", 200, None, "01", 500, 2, 0),
            (1, "7", "P1", "CoverageB", 30, None, "01", 500, 2, 0),
            (1, "7", "P2", None, None, None, None, None, 0, 0),
        ],
    ),
    "expand_sibling_arrays": JobTestCase(
        HISTORY_TABLES,
        [
            (1, "F1", "Hail", 9, None),
            (1, "F2", "Hail", 9, None),
            (2, None, None, None, None),
        ],
        "landing_id form_code claim_cause claim_amount holder_age",
    ),
    "align_drifted_types": JobTestCase(
        HISTORY_TABLES,
        [
            (1, "7", 2, None, True, None, "2024-12-31 23:00:00", ""),
            (2, "7", None, None, None, None, None, ""),
        ],
    ),
    "quarantine_invalid_documents": JobTestCase(
        HISTORY_TABLES,
        [
            (1, "Underwriting", 2, "7", "not_an_object"),
            (1, "Risks.Properties", 4, "7", "missing_unit_id"),
            (3, "$", 0, None, "not_an_object"),
            (4, "$", 0, None, "missing_id"),
            (5, "$", 0, None, "empty_body"),
        ],
    ),
    "upsert_with_new_columns": JobTestCase(
        HISTORY_TABLES,
        [
            ("versions", "7", 1, "B", None, True, False, 2),
            ("versions", "7", 2, "FASTFEE", 4, None, None, 1),
        ],
    ),
    "ingest_policy_documents": JobTestCase(
        HISTORY_TABLES,
        [("versions", "7", "AVHO2", "Policy Cancelled", None, 900, 2, 0, 2, 2)],
    ),
    "stream_document_upserts": JobTestCase(
        HISTORY_TABLES,
        [("versions", "7", 2, "AVHO2", "Policy Cancelled", None, None, 2)],
    ),
    "home_premium_from_documents": JobTestCase(
        SINGLE_DELIVERY_TABLES, [("2025-02-01", "AV", "A1", 1, 0, -800.5, 5)]
    ),
    # Booked late on January 31, local time. The first fee comes from the corrected document, the second from the original.
    "home_transaction_register": JobTestCase(
        HISTORY_TABLES,
        [
            (
                "7",
                "2025-01-01",
                "2025-02-01",
                "AVHO2",
                "2025-02-10",
                "Cancellation - Flat",
                "Future",
            )
            + (-900, -800.5, -24, 4)
        ],
    ),
    "home_property_exposure": JobTestCase(
        HOME_TABLES,
        [
            ("1", "P1", "AVHO1", "01", None, 500, 200, 234, 1000),
            ("2", "P1", None, "01", None, 500, 200, 230, 1000),
            ("2", "P9", None, None, None, None, 200, 230, None),
        ],
        "policy_ref property_id policy_number postal_code year_built tiv dwelling_limit total_limit postal_tiv",
    ),
    "find_text_in_documents": JobTestCase(
        HISTORY_TABLES, [(1, "FeesAndTaxes[].Code", "7", 1)]
    ),
    "document_schema_drift": JobTestCase(
        HISTORY_TABLES,
        [
            ("number", 1, 1, "2024-10-05 03:00:00"),
            ("string", 2, 2, "2025-02-01 12:00:00"),
        ],
        "json_type occurrences deliveries last_seen",
        "path = 'FeesAndTaxes[].Amount'",
    ),
    "last_load_log": JobTestCase(
        HISTORY_TABLES,
        [
            (
                "versions",
                "2024-10-01",
                1,
                "2024-10-05 03:00:00",
                "2024-10-04 23:00:00",
                "2024-10-05 08:30:00",
            ),
            (
                "versions",
                "2025-02-01",
                4,
                "2025-02-04 01:00:00",
                "2025-02-03 20:00:00",
                "2025-02-04 06:30:00",
            ),
        ],
    ),
    "ingest_submission_metrics": JobTestCase(
        SUBMISSION_TABLES,
        [
            ("1", None, None, None, None, "", None, 3, 0, 1, 0, 0),
            ("2", None, None, None, 1.5, None, None, 0, 0, 0, 0, 2),
        ],
    ),
    "patch_merge_submissions": JobTestCase(
        SUBMISSION_TABLES,
        [
            ("1", "both", "new", 3, None, "", None),
            ("2", "stored", None, None, None, None, None),
        ],
    ),
    "clean_submission_values": JobTestCase(
        SUBMISSION_TABLES,
        [
            ("2024-12-01", "status", 0, 1, 1, False),
            ("2025-01-01", "status", 0, 1, 0, True),
            ("2025-01-01", "tags", 0, 1, 0, True),
            ("2025-01-01", "processing_seconds", 0, 1, 0, True),
        ],
        where="cleaned > 0",
    ),
    "submission_field_accuracy": JobTestCase(
        SUBMISSION_TABLES, [("b", 1, 0, 1, 0, 1, 1, None)]
    ),
}
