"""Generate a small synthetic book of business covering the edge cases that the input schemas allow.

Values are drawn from short lists to produce key collisions, sort ties and dates on period boundaries. Any value
may be null, rows are duplicated, and keys are skewed: one policy, version, account and document each account for
about a third of their table.
"""

import json
from random import Random

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tests.support import make_code_rows, schema_of

DAYS = [
    *(
        "2023-12-31",
        "2024-06-01",
        "2024-08-31",
        "2024-09-08",
        "2025-01-01",
        "2025-02-28",
        "2025-03-31",
    ),
    *(
        "2025-06-01",
        "2025-06-10",
        "2025-06-15",
        "2025-06-30",
        "2025-07-01",
        "2025-07-15",
        "2025-08-01",
    ),
]
TERM_STARTS = ["2024-06-01", "2025-01-01", "2025-06-30", "2025-07-15", "2025-08-01"]
TIMES = ["00:00:00", "00:30:00", "11:30:00", "11:30:00.000001", "23:59:59.999999"]
AMOUNTS = [
    "0",
    "0.01",
    "0.50",
    "25",
    "-25",
    "25",
    "100",
    "-100",
    "333.33",
    "1234567.89",
]
BASE_NUMBERS = [
    f"{state}PA{serial:09}" for state in ("AV", "BR", "é ") for serial in range(9)
]
NUMBERS = [
    *(base + suffix for base in BASE_NUMBERS for suffix in ("", "-1", "-2")),
    *(
        "",
        " ",
        "Q2",
        "AVPA00000001",
        "AVPA00000002 ",
        "NO-DIGITS-AT-ALL",
        "AVPA000000003-01",
        "BRPA1-12345678901",
    ),
]
STATUSES = [
    *["Active Policy"] * 6,
    *["Expired"] * 3,
    *(
        "Policy Cancelled",
        "Pending Cancellation",
        "Pending Cancellation-Signed Application",
        "Rescind",
    ),
    *(
        "Renewal-Offered",
        "Non-Renewal - Added",
        "Submission Declined",
        "Policy Cancelled - Signature Pending",
    ),
]
NAMES = ["", " ", "o'lin-VANE", "ÉMÑ de la", "x2y", "a_b"]
CATEGORIES = "RCVN%^P1E2S3X4Y5M"

COLUMN_CHOICES = {
    "policy_number": NUMBERS + NUMBERS[:1] * 40,
    "previous_policy_number": NUMBERS + [None] * 300,
    "policy_num": BASE_NUMBERS + BASE_NUMBERS[:1] * 13 + [""],
    "policy_ref": [f"V{number}" for number in range(330)] + ["V0"] * 160,
    "account_number": [*range(12), *[0] * 6],
    "claim_number": [*range(40), *[0] * 20],
    "unit_id": ["1", "1", "2"],
    "effective_date": TERM_STARTS,
    "expiration_date": [
        "2025-01-01",
        "2025-07-01",
        "2025-07-15",
        "2025-08-01",
        "2026-01-01",
        "2026-01-01",
    ],
    "client": ["ALDER", "ALDER", "BIRCH"],
    "product": ["Personal Auto", "Personal Auto", "Trucking"],
    "policy_status": STATUSES,
    "txn_type": [
        "NEW",
        "Policy",
        "Renewal",
        "Endorsement",
        "Cancellation",
        "Cancel",
        "Reinstate",
        "Non Renewals",
    ],
    "txn_status": ["Committed"] * 6 + ["Committed ", "Voided", "Voided", "Pending"],
    "first_name": NAMES,
    "last_name": NAMES,
    "street": [
        "12 Oak St",
        "12",
        " 12 ",
        "12  Oak",
        "12A",
        "12A ",
        "PO Box 9",
        "",
        " Elm",
        "1\n2 x",
    ],
    "postal_code": [f"{number:05}" for number in range(14)] + ["000011234", "1"],
    "agency_code": ["A1", "A2", "A3", "A4"],
    "agent_code": ["A1-1", "A1-2", "A4-1", "?"],
    "is_non_owner": ["0", "0", "0", "1"],
    "is_deleted": ["0"] * 5 + ["1", "2"],
    "sup_valid": ["1"] * 8 + ["0"],
    "rev_trans_flg": ["0"] * 8 + ["1"],
    "approval_status": ["A", "A", None, "P"],
    "vehicles.status": ["Valid"] * 5 + ["Active", "valid"],
    "coll_deductible": ["500", "NoCov", "", "5.0", "007", "500\n"],
    "otc_deductible": ["250", "1000", "NoCov", "-1"],
    "vehicle_coverages.name": ["BI", "UMBI", "UMB", "CMP", "COL", "ADD", "LBO", "TOW"],
    "vehicle_coverages.description": ["COMP", "COLL", "COMP", "COLL", "comp"],
    "type": ["PhNo", "PhNo", "Email"],
    "sub_type": ["Primary", "Primary", "Secondary"],
    "code": ["POLFEE", "INSFEE", "TRAVELCLUB", "ADD", "BI"],
    "commission_type": ["LBO", "LBO", "LBP", "ADD", "BI"],
    "transaction_type": ["NEW", "NEW", "RENEWAL"],
    "commission_rates.value": ["0", "-1", "10", "10", "12.55"],
    "new_status": [
        "Submission",
        "Quote Offered",
        "Policy In Force",
        "Policy In Force",
        "Submission Declined",
        "?",
    ],
    "premium_factors.name": ["Cargo", "PIP", "Comp", "Collision", "?"],
    "billing_plans": [
        "Settlement Deduction",
        "Monthly",
        "A Direct Bill",
        "direct bill",
        "?",
    ],
    "providers.name": [" other ", "OTHER", "Zed", "abe"],
    "addresses.description": ["Company Address", "Company Address", "Yard"],
    "payplan_json": [
        '[{"PPDescription":"A","IsSelected":true,"DownPaymentAmount":1.5},{"PPDescription":"B","IsSelected":"true"}]',
        '[7,null,{"IsSelected":true,"Installments":[{"Date":"2025-01-02","DownPay":1},{"DownPay":9},'
        '{"Date":"2025-01-02T00:00:00","DownPay":2},{"Date":"2024-01-01","DownPay":3}]}]',
        '[{"PPDescription":"C","IsSelected":true},{"PPDescr',
        '{"PPDescription":"D","IsSelected":true}',
        '[{"PPDescription":"E","IsSelected":"True","isselected":true}]',
        *("[]", ""),
    ],
    "policy_condition": [1, 1, 2],
    "status_reason": [1, 5, 9],
    "ledger": ["BILLING_FEE", "STATEMENT_FEE", "PAYMENT", "SUSPENSE", "COMMISSION"],
    "fee_code": [1, 2, 3, 4, 5, 6],
    "is_valid": [1, 1, 1, 0],
    "is_waived": [0, 0, 2, 1],
    "is_reversed": [0, 0, 2, 1],
    "updated": [1, 1, 0],
    "batch_type": ["ACH", "ACH", "ach"],
    "opr_type": [f"T{category}" for category in CATEGORIES + "PPPP?"],
    "cov_code": ["BI", "UMBI", "GLS", "OLD", "?"],
    "company": ["40", "40", "41", "55", "?"],
    "lob": ["PPA", "PA", "MC"],
    "state": ["AV", "BR"],
}

CODE_LISTS = [
    {"code_type": "COMPANY", "code": "40", "description": "House", "is_valid": True},
    *make_code_rows("COMPANY", {"41": True, "55": False}, "is_valid"),
    *make_code_rows("LOB", {"PPA": "Auto", "MC": None}),
    *make_code_rows("GROUP_COVERAGE", {"UMB": "Uninsured", "CMP": None}),
    {"code_type": "COVERAGE", "code": "BI", "description": "Injury", "maps_to": "LIA"},
    *make_code_rows("COVERAGE", {"UMBI": "UMB", "GLS": "CMP", "OLD": None}, "maps_to"),
    *make_code_rows(
        "FINANCIAL_TYPE",
        {f"T{category}": category for category in CATEGORIES},
        "maps_to",
    ),
    *make_code_rows(
        "RATE_GROUP",
        {"BI": "LBO", "UMBI": "LBO", "CMP": "LBP", "COL": "LBP", "TOW": None},
        "maps_to",
    ),
    *make_code_rows(
        "TRUCK_GROUP",
        {"Cargo": "IM", "PIP": "PIP", "Comp": "PD", "Collision": "PD"},
        "maps_to",
    ),
    *make_code_rows("AGENCY", {"A1": "First", "A2": None, "A3": "Third"}),
    {
        "code_type": "AGENCY_LOCATION",
        "code": "A1-1",
        "description": "Town",
        "maps_to": "A1",
    },
    *make_code_rows(
        "AGENCY_LOCATION",
        {"A1-2": "A1", "A2-1": "A2", "A4-1": "A4", "A9-1": None},
        "maps_to",
    ),
    *make_code_rows(
        "BILLING_AGENT", {"A1-1": " Padded  ", "A1-2": None, "A4-1": "Plain"}
    ),
    *make_code_rows("PAY_PLAN", {"1": "Full", "2": "Two", "3": None}),
    *make_code_rows("BRANCH", {"1": "AV", "2": None, "3": "BR"}),
    *make_code_rows("BILL_STATUS", {"1": "Current"}),
    *make_code_rows("STATUS_REASON", {"1": "New", "5": "Renewal"}),
    *make_code_rows(
        "INACTIVE_STATUS",
        dict.fromkeys(["Expired", "Policy Cancelled", "Submission Declined"]),
    ),
    *make_code_rows("ENDED_STATUS", dict.fromkeys(["Expired", "Policy Cancelled"])),
    *make_code_rows(
        "UNBILLED_STATUS", dict.fromkeys(["Rescind", "Pending Cancellation"])
    ),
    *make_code_rows("PAYMENT_BATCH", {"ACH": None}),
    *make_code_rows("RECON_EXCEPTION", {NUMBERS[3]: None}),
]


def _generate_value(rng: Random, parent_name: str, name: str, data_type: DataType):
    if rng.random() < 0.05:
        return None
    match data_type:
        case StructType():
            return {
                field.name: _generate_value(rng, name, field.name, field.dataType)
                for field in data_type
            }
        case ArrayType():
            return [
                _generate_value(rng, parent_name, name, data_type.elementType)
                for _ in range(rng.randrange(5))
            ]
        case DateType():
            default_choices = DAYS
        case TimestampNTZType():
            default_choices = [f"{rng.choice(DAYS)} {time}" for time in TIMES]
        case DecimalType():
            default_choices = AMOUNTS
        case StringType():
            default_choices = ["a", "B", "", " ", "é"]
        case _:
            default_choices = [-1, 1, 2, 3]
    return rng.choice(
        COLUMN_CHOICES.get(f"{parent_name}.{name}")
        or COLUMN_CHOICES.get(name, default_choices)
    )


def _generate_rows(
    rng: Random, table: str, count: int, required_columns: tuple[str, ...] = ()
) -> list[dict]:
    rows = (_generate_value(rng, "", table, schema_of(table)) for _ in range(count))
    rows = [
        row
        for row in rows
        if row and all(row[name] is not None for name in required_columns)
    ]
    return rows + rng.choices(rows[:4], k=count // 5)


def _assign_sequential_keys(rows: list[dict], key: str, format_key=int) -> list[dict]:
    return [row | {key: format_key(index)} for index, row in enumerate(rows)]


def _deduplicate(rows: list[dict], *keys: str) -> list[dict]:
    return list({tuple(row[key] for key in keys): row for row in rows}.values())


def _generate_json(rng: Random, template):
    """Generate a JSON value from a template, where tuples list choices. Fields are randomly omitted, null or empty."""
    if isinstance(template, tuple):
        return _generate_json(rng, rng.choice(template))
    if rng.random() < 0.06:
        return None
    if isinstance(template, list):
        return [
            _generate_json(rng, template[0]) or template[1]
            for _ in range(rng.randrange(4))
        ]
    if isinstance(template, dict):
        keep_rate = 0 if rng.random() < 0.06 else 0.92
        return {
            name: _generate_json(rng, field)
            for name, field in template.items()
            if rng.random() < keep_rate
        }
    return template


# A list template has the form [element template, fallback for null or empty elements].
_MONEY_CHOICES = (0, 12.5, -3, "15.00", "NaN", "x", 12345678.9)
_DATE_CHOICES = ("2025-01-31T00:00:00", "2024-02-30", "2024-12-01", "01/02/2025")
_MIXED_ARRAY_TEMPLATE = [
    ({"Type": "PhNo", "Value": ("1", 2)}, "plain é", 417, True),
    None,
]
_PARTY_TEMPLATE = {
    "Code": ("A1", "A2"),
    "Address": ("1 Elm", {"City": "X"}),
    "Communications": _MIXED_ARRAY_TEMPLATE,
    "Products": _MIXED_ARRAY_TEMPLATE,
}
_POLICY_DOCUMENT_TEMPLATE = {
    "id": (*"a" * 12, *"bcdefghijklmnopqrstuvw", 7, "7"),
    "PolicyNumber": ("AVHO1", "BRHO2", ""),
    "PolicyStatus": ("Policy In Force", "NaN"),
    "policystatus": "another member",
    "EffectiveDate": _DATE_CHOICES,
    "ExpirationDate": ("2025-07-15", "2025-07-16T00:00:00", "2026-01-01"),
    "Audit": {
        "LastUpdatedOn": (
            "2024-09-08T00:30:00",
            "2025-01-01 23:00:00-05:30",
            "2025-01-01T00:00:00.250Z",
            "",
        )
    },
    "Transaction": {
        "Number": (0, 1),
        "Type": ("NEW", "Cancellation", "Endorsement"),
        "PremiumType": "Flat",
        "Status": ("Committed", "Committed", "Committed", "Voided"),
        "Date": (*_DATE_CHOICES, "2025-03-31T23:00:00-05:00", "2025-04-01"),
        "EffectiveDate": (*_DATE_CHOICES, "2025-03-01T10:00:00", "2025-04-01"),
    },
    "TotalPremium": {"AnnualPremium": _MONEY_CHOICES},
    "TransactionTotalPremium": {
        "EffectivePremium": _MONEY_CHOICES,
        "AnnualPremium": _MONEY_CHOICES,
    },
    "FeesAndTaxes": [
        {
            "Code": ("FASTFEE", "fastfee"),
            "Amount": _MONEY_CHOICES,
            "IsOverride": (True, False),
            "IsProRated": (True, False),
        },
        {},
    ],
    "TransactionFeesAndTaxes": [
        {"ProductFeesAndTaxes": {"Status": "Active", "IsTaxable": (True, "a FASTFEE")}},
        None,
    ],
    "PolicyStatusHistory": [{"NewStatus": "Submission"}, {}],
    "Payplan": [
        {
            "IsSelected": (True, False, "?"),
            "Installments": [{"Date": _DATE_CHOICES, "DownPay": _MONEY_CHOICES}, {}],
        },
        {},
    ],
    "AgentCommission": [({"Value": 10}, "n/a", 1, ["x", "x"]), None],
    "InsuredAccount": {
        "FirstName": ("Émile", ""),
        "LastName": "Ñ",
        "CreditScore": {"Score": (700, 7.5, 10**12)},
    },
    "JointPolicyHolders": [{"FirstName": ("A", "B"), "Age": {"Value": 50}}, None],
    "Forms": [{"Code": ("F1", "F2")}, None],
    "Claims": [{"Cause": "Hail", "Amount": _MONEY_CHOICES}, None],
    "ExtraEmails": [("a@mail.example", "b@mail.example"), None],
    "Agency": _PARTY_TEMPLATE,
    "Agent": _PARTY_TEMPLATE,
    "UnderWriter": {"Code": "U", "Products": [("HO3", "HO5"), None]},
    "PolicyRiskAttributes": {
        "EndorsementCount": (1, 2.0, "3.0", "2.5", "-4", "", True),
        "CurrentPolicyBalance": (1.25, "7", "NaN", "-Infinity", " "),
        "IsNonRenewal": (True, "False", "TRUE", 1, "0", "yes"),
        "OriginalInceptionDate": _DATE_CHOICES,
    },
    "Risks": {
        "Properties": [
            {
                "UnitId": ("P1", "P2", 3),
                "Status": ("Valid", "Valid", "valid"),
                "Address": {"State": ("AV", "BR"), "Postalcode": ("01", 1)},
                "Premium": {"AnnualPremium": _MONEY_CHOICES},
                "Coverages": [{"Name": ("A", "B"), "Limit": _MONEY_CHOICES}, {}],
                "PropertyRiskAttributes": {
                    "TIV": _MONEY_CHOICES,
                    "DogDetails": [{"Breed": "x"}, {}],
                },
            },
            "stray",
        ]
    },
}
_FIELDS_TEMPLATE = [{"field": ("roof", "Roof", "year"), "value": "v"}, None]
_SUBMISSION_TEMPLATE = {
    "id": (*"aaaabcdefghijk", 9000194700),
    "status": ("extracted", "nan", ""),
    "page_count": (1, 2, "NaN"),
    "processing_seconds": (1.5, "Infinity", "-Infinity", "NaN"),
    "reviewer": {"name": ("Ana", "NaN"), "team": ("intake", "Infinity")},
    "tags": ["rush", None],
    "archived_on": None,
    "total_green_fields_detailed": _FIELDS_TEMPLATE,
    "total_yellow_fields_detailed": _FIELDS_TEMPLATE,
    "total_modified_green_fields_detailed": _FIELDS_TEMPLATE,
    "manual_added_fields": [("roof", "extra"), None],
}

# Deliberately malformed bodies, plus one that spells FASTFEE with a Unicode escape.
_EDGE_CASE_BODIES = [
    *(None, "", "  ", "null", '"x"', '[{"id":1}]', '{"id":"a"', '{"id":"a"} x'),
    r'{"id":"z","k":"FAST\u0046EE"}',
]


def _generate_deliveries(rng: Random, template: dict, count: int) -> list[dict]:
    bodies = [
        json.dumps(_generate_json(rng, template), ensure_ascii=rng.random() < 0.5)
        for _ in range(count)
    ]
    bodies += _EDGE_CASE_BODIES
    rng.shuffle(bodies)
    days = rng.choices([*DAYS, "2024-11-01"], k=len(bodies))
    return _assign_sequential_keys(
        [{"landed_at": day, "body": body} for day, body in zip(days, bodies)],
        "landing_id",
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    account_keys = ("account_number", "policy_num")
    term_keys = ("policy_num", "effective_date")
    policy_deliveries = _generate_deliveries(rng, _POLICY_DOCUMENT_TEMPLATE, 120)
    return {
        "policy_documents": [
            row | {"container": rng.choice(["versions", "policy"])}
            for row in policy_deliveries
        ],
        "submission_documents": _generate_deliveries(rng, _SUBMISSION_TEMPLATE, 60),
        "policy_versions": _assign_sequential_keys(
            _generate_rows(rng, "policy_versions", 320), "policy_ref", "V{}".format
        ),
        "policy_current": _assign_sequential_keys(
            _generate_rows(rng, "policy_current", 260), "policy_ref", "C{}".format
        ),
        "vehicles": _generate_rows(rng, "vehicles", 1200, ("policy_ref",)),
        "vehicle_coverages": _generate_rows(
            rng, "vehicle_coverages", 2500, ("policy_ref",)
        ),
        "billing_accounts": _deduplicate(
            _generate_rows(rng, "billing_accounts", 250, account_keys), *account_keys
        ),
        "billing_terms": _deduplicate(
            _generate_rows(rng, "billing_terms", 200, term_keys), *term_keys
        ),
        "billing_transactions": _generate_rows(rng, "billing_transactions", 500),
        "billing_entries": _assign_sequential_keys(
            _generate_rows(rng, "billing_entries", 900, ("ledger",)), "entry_id"
        ),
        "claim_ledger": _assign_sequential_keys(
            _generate_rows(rng, "claim_ledger", 900), "movement_id"
        ),
        "code_lists": CODE_LISTS,
    }
