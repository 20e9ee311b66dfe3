"""Test cases for jobs that maintain tables across multiple runs. The documents are synthetic test data."""

from tests.worked import A, B, C, JobTestCase, make_code_list, table
from tests.worked.documents import make_landed_rows
from tests.worked.finance import FINANCE_TABLES
from tests.worked.policies import FLEET_TABLES, TRUCKING_TABLES

CLAIMS = FINANCE_TABLES["claim_ledger"]
LINES = FINANCE_TABLES["vehicle_coverages"]
UNCOUNTED_CLAIM = CLAIMS[0] | {
    "movement_id": 6,
    "policy_number": B,
    "acc_date": "2025-07-15",
}


def make_policy_document(
    document_id: str, policy_number: str, status: str, fee_count: int
) -> dict:
    return {
        "id": document_id,
        "PolicyNumber": policy_number,
        "PolicyStatus": status,
        "FeesAndTaxes": [{"Code": "F"}] * fee_count,
    }


def make_home_document(*units: tuple[str, dict | None]) -> dict:
    return {
        "id": 1,
        "Risks": {"Properties": table("UnitId PropertyRiskAttributes", *units)},
    }


CANCEL_REINSTATE_DELIVERIES = make_landed_rows(
    ("2025-01-01", make_policy_document("now", "H1", "Policy Cancelled", 1)),
    ("2025-01-01", make_policy_document("v1", "H1", "Quote", 3)),
    ("2025-01-01", make_policy_document("v2", "H1", "Quote", 2)),
    ("2025-05-31T23:59", make_policy_document("v3", "H2", "Policy Cancelled", 2)),
    ("2025-06-01", make_policy_document("v1", "H1", "Reinstated", 1)),
    ("2025-06-01", make_policy_document("v3", "H2", "Reinstated", 1)),
    container="versions",
)
CANCEL_REINSTATE_DELIVERIES[0]["container"] = "policy"

TILE_ROOF_ATTRIBUTES = {
    "YearBuilt": 1990,
    "RoofType": "Tile",
    "DistanceToCoast": 1.5,
    "ProtectionClass": {"Protected": 3, "Other": 9},
}
NONCONFORMING_ATTRIBUTES = {"TIV": 5, "rooftype": "x", "DistanceToCoast": "far"}
COVERAGE_TABLES = {
    "policy_versions": [
        *table(
            "policy_ref txn_number",
            ("z", None),
            ("y", 1),
            ("x", 3),
            policy_number=A,
            txn_status="Committed",
        ),
        {
            "policy_ref": "void",
            "txn_number": 2,
            "policy_number": A,
            "txn_status": "Voided",
        },
        *table("policy_ref", ("b1",), ("b2",), policy_number=B, txn_status="Committed"),
    ],
    "vehicles": [
        *table(
            "policy_ref unit_id",
            *("z1", "z1", "y1", "y2", "x2"),
            ("void", "1"),
            ("b2", "1"),
            is_deleted="0",
        ),
        {"policy_ref": "x", "unit_id": "1", "is_deleted": "1"},
    ],
    "vehicle_coverages": table(
        "policy_ref unit_id name annual_premium",
        *(
            ("z", "1", "BI", 5),
            ("z", "1", "BI", 5),
            ("z", "1", "PD", 7),
            ("z", "1", "TOW", 1),
        ),
        *(
            ("y", "1", "BI", 10),
            ("y", "1", "PD", 8),
            ("y", "1", "CMP"),
            ("y", "2", "BI", 4),
        ),
        *(("x", "1", "BI", 10), ("x", "2", "BI", 4), ("x", "2", None, 9)),
        *(("void", "1", "BI", 99), ("b2", "1", "BI", 2)),
    ),
}
TERM = {"effective_date": "2025-01-01"}
LEDGER_TABLES = {
    "policy_versions": table(
        "policy_ref effective_premium last_updated_on policy_status",
        ("in time", 1, "2024-01-01T10:00", "Active"),
        ("too slow", 2, "2025-03-01T10:00", "Active"),
        ("unbilled", 3, "2025-03-01T10:00", "Rescind"),
        ("no amount", None, "2025-03-01T10:00", "Active"),
        ("last due", 4, "2025-07-15T11:30", "Active"),
        ("answered", 5, "2025-07-15T11:30", "Active"),
        ("not due", 6, "2025-07-15T11:30:00.000001", "Active"),
        ("no time", 7, None, "Active"),
        policy_number=f"{A}-1",
        txn_status="Committed",
        txn_type="NEW",
        **TERM,
    ),
    "billing_transactions": table(
        "premium time_stamp",
        *(
            (1, "2024-01-01T09:30"),
            (1, "2024-01-01T10:30"),
            *[(2, "2025-03-01T10:30:01")] * 2,
        ),
        *((None, "2025-03-01T10:00"), (5, "2025-07-15T11:59")),
        policy_num=A,
        **TERM,
    ),
    "code_lists": make_code_list("UNBILLED_STATUS", "Rescind"),
}
PRIOR_TERM_VERSIONS = table(
    "policy_ref txn_effective_date annual_premium",
    ("b1", "2024-12-22", 400),
    ("b2", "2025-01-01", 800),
    policy_number=B,
    product="Trucking",
    txn_status="Committed",
    effective_date="2024-12-22",
    expiration_date="2026-01-26",
    account_number=5,
)
ROLLFORWARD_TABLES = TRUCKING_TABLES | {
    "policy_versions": TRUCKING_TABLES["policy_versions"] + PRIOR_TERM_VERSIONS,
    "billing_accounts": table(
        "policy_num balance", (A, 3), (B,), (C, 12), account_number=5
    ),
}

CASES = {
    "purge_and_reload_documents": JobTestCase(
        {"policy_documents": CANCEL_REINSTATE_DELIVERIES},
        [
            ("policy", "Policy", 1, 1, 0, 0),
            ("policy", "FeesAndTaxes", 1, 1, 0, 0),
            ("policy", "TotalPremium", 0, 0, 0, 0),
            ("versions", "Policy", 3, 2, 2, 1),
            ("versions", "FeesAndTaxes", 7, 5, 3, 1),
            ("versions", "TotalPremium", 0, 0, 0, 0),
        ],
        where="table_name IN ('Policy', 'FeesAndTaxes', 'TotalPremium')",
    ),
    "backfill_new_columns": JobTestCase(
        {
            "policy_documents": make_landed_rows(
                (
                    "2025-01-01",
                    make_home_document(
                        ("replaced", NONCONFORMING_ATTRIBUTES), ("bare", None)
                    ),
                ),
                (
                    "2024-12-31",
                    make_home_document(
                        ("old", {"TIV": 1}),
                        ("old", TILE_ROOF_ATTRIBUTES),
                        ("replaced", TILE_ROOF_ATTRIBUTES),
                    ),
                ),
                container="policy",
            )
        },
        [
            ("policy", "1", "old", 1990, None, "Tile", 1.5, 3, 1),
            ("policy", "1", "replaced", None, 5, None, None, None, 2),
            ("policy", "1", "bare", None, None, None, None, None, 2),
        ],
    ),
    "store_policy_book": JobTestCase(
        FLEET_TABLES,
        [("policy_versions", 10, 10), ("vehicles", 9, 7), ("vehicle_coverages", 10, 7)],
        "table_name row_count versions",
    ),
    "coverage_change_log": JobTestCase(
        COVERAGE_TABLES,
        [
            ("y", "z", "1", "PD", "repriced", 7, 8),
            ("y", "z", "1", "TOW", "coverage_dropped", 1, None),
            ("y", "z", "1", "CMP", "coverage_added", None, 0),
            ("y", "z", "2", "BI", "vehicle_added", None, 4),
            *(
                ("x", "y", "1", coverage, "vehicle_removed", old_premium, None)
                for coverage, old_premium in (("BI", 10), ("PD", 8), ("CMP", 0))
            ),
            ("b2", "b1", "1", "BI", "vehicle_added", None, 2),
        ],
        "policy_ref previous_ref unit_id coverage change_kind old_premium new_premium",
    ),
    "policy_experience_upkeep": JobTestCase(
        FINANCE_TABLES | {"claim_ledger": [*CLAIMS, UNCOUNTED_CLAIM]},
        [
            (
                "2025-06-01",
                A,
                "UMB",
                204,
                204,
                20.4,
                50,
                368,
                730,
                272,
                102,
                "2025-07-01",
            ),
            ("2025-07-01", A, "UMB", 0, 0, 0, 62, 306, 730, 0, 0, "2025-07-01"),
            ("2025-06-01", B, "UMB", 0, -4, 0, 0, 0, 0, 0, 0, "2025-07-15"),
            ("2025-07-01", B, "UMB", 0, 0, 0, 0, 0, 0, 0, 0, "2025-07-15"),
        ],
    ),
    "trucking_rollforward_sql": JobTestCase(
        ROLLFORWARD_TABLES,
        [(A, 0, 8000.02, 2000.01, 6000.02, None, 0), (B, 390, 400, 400, 390, 5, 12)],
    ),
    "quarterly_loss_comparison": JobTestCase(
        FINANCE_TABLES
        | {
            "claim_ledger": CLAIMS
            + table(
                "movement_id acc_date",
                (6, "2024-04-01"),
                (7, "2024-07-01"),
                (8, "2025-03-31"),
                **CLAIMS[1],
            )
        },
        [("AV", "UMBI", 2, 142, 272, 1, 120, 0)],
    ),
    "large_loss_coverages": JobTestCase(
        FINANCE_TABLES
        | {
            "claim_ledger": CLAIMS
            + table(
                "policy_number amount",
                (A, 24_728),
                (B, 24_999.99),
                (C, 30_000),
                **CLAIMS[0],
            )
        },
        [(A, 1, 25_000, "UMBI", 0, 569), (C, 1, 30_000, None, 0, 0)],
    ),
    "balanced_premium_ledger": JobTestCase(
        FINANCE_TABLES
        | {
            "vehicle_coverages": [
                *LINES,
                {"policy_ref": "unknown", "name": "BI", "effective_premium": 9},
            ]
        },
        [
            ("2025-01-01", "AV", "UMB", "booked", 1, 365),
            ("2025-06-01", "AV", "UMB", "booked", 2, 200),
            (None, None, "BI", "no_version", 1, 9),
        ],
    ),
    "stream_unmatched_postings": JobTestCase(
        LEDGER_TABLES,
        [
            ("Policy", 2, "too slow"),
            ("Policy", None, "no amount"),
            ("Policy", 4, "last due"),
        ]
        + [("Billing", 2, None), ("Billing", 2, None), ("Billing", None, None)],
        "source amount policy_ref",
    ),
}
