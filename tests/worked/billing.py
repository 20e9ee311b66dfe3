"""Test cases for policy-to-billing ledger reconciliation and billing account jobs."""

from tests.support import make_code_rows
from tests.worked import A, B, C, D, JobTestCase, make_code_list, table

TERM, RENEWED = "2025-01-01", f"{A}-1"
# Billing posts the first premium three times and is missing the second; policy B's postings net to zero.
LEDGER_TABLES = {
    "policy_versions": table(
        "policy_ref policy_number effective_premium last_updated_on",
        ("1", RENEWED, 100, "2025-07-15T11:30"),
        ("2", RENEWED, 30, "2025-02-01"),
        ("too fresh", C, 5, "2025-07-15T11:31"),
        txn_status="Committed",
        txn_type="Renewal",
        policy_status="Active Policy",
        effective_date=TERM,
    ),
    "billing_transactions": table(
        "policy_num premium time_stamp status_reason fee1 tax6",
        (A, 100, "2025-01-02", 5, 1, 0.5),
        (A, 100, "2025-01-02", 5),
        (A, 100, "2025-01-09", 5),
        (B, 8, "2025-03-01"),
        (B, -8, "2025-03-02"),
        (D, 2, "2025-07-15T12:00"),
        effective_date=TERM,
    ),
    "billing_terms": table(
        "policy_num number_io", (A, ""), (B, "typed in"), effective_date=TERM
    ),
    "code_lists": make_code_rows("STATUS_REASON", {"5": "Renewal"}),
}
ACCOUNT_TABLES = {
    "billing_accounts": table(
        "account_number policy_num branch balance billing_status",
        (1, A, 4, 0, 1),
        (2, B, 4, 0.01),
        (3, C, 99),
    ),
    "billing_terms": table(
        "policy_num effective_date account_number pay_plan",
        (A, "2024-01-01", 1, 1),
        (A, TERM, 1, 2),
        (B, TERM, 2, 2),
    ),
    "billing_transactions": table(
        "effective_date endorsement status status_reason insured_fullname",
        (TERM, 1, 3, 5, "Earlier Name"),
        (TERM, 2, 1, 1, "Later Name"),
        ("2020-01-01",),
        policy_num=A,
    ),
    "billing_entries": [
        *table(
            "entry_id account_number policy_num agent_code amount",
            (1, 1, A, "G", 12),
            (2, 2, B, "G", 3),
            (3, 2, B, "unlisted", 3),
            ledger="COMMISSION",
            effective_date=TERM,
            entry_date="2025-02-01",
        ),
        *table(
            "entry_id amount updated batch_type",
            (4, 70, 1, "CHK"),
            (5, 50, 1, "CHK"),
            (6, 9, 0, "CHK"),
            (7, 9, 1, "other"),
            ledger="PAYMENT",
            account_number=1,
            entry_date="2025-02-01",
        ),
        *table(
            "entry_id account_number sequence_no amount",
            (8, 1, 2, 6),
            (9, 1, 1, 99),
            (10, 2, 1, 5),
            (11, 77, 1, 5),
            ledger="SUSPENSE",
        ),
    ],
    "code_lists": [
        *make_code_rows("BRANCH", {"4": "AV"}),
        *make_code_rows("BILLING_AGENT", {"G": "Gate Agency  "}),
        *make_code_rows("PAY_PLAN", {"1": "Full", "2": "Monthly"}),
        *make_code_rows("BILL_STATUS", {"1": "Paid"}),
        *make_code_list("PAYMENT_BATCH", "CHK"),
    ],
}
RECEIVABLE_TABLES = ACCOUNT_TABLES | {
    "billing_transactions": table(
        "endorsement_date premium fee1",
        ("2025-01-01", 100),
        ("2025-04-16", 50),
        ("2025-06-15", None, 7),
        ("2025-07-01", -5),
        ("2025-07-16", 999),
        account_number=1,
    )
}

CASES = {
    "resolve_billing_term_numbers": JobTestCase(
        LEDGER_TABLES,
        [
            (RENEWED, "version", "Renewal", 1.5),
            *[(RENEWED, "version", "Renewal", 0)] * 2,
            *[("typed in", "override", None, 0)] * 2,
            (None, "unresolved", None, 0),
        ],
        "policy_number resolved_by transaction_type fees_and_taxes",
    ),
    "reconciliation_ledger": JobTestCase(
        LEDGER_TABLES,
        [
            ("Policy", 100),
            ("Policy", 30),
            *[("Billing", 100)] * 3,
            ("Billing", 8),
            ("Billing", -8),
        ],
        "source amount",
    ),
    "premium_variance_by_policy": JobTestCase(
        LEDGER_TABLES,
        [
            (RENEWED, 2, 3, 130, 300, -170, "High"),
            ("typed in", 0, 2, 0, 0, 0, "No Variance"),
        ],
    ),
    "reconciliation_summary": JobTestCase(
        LEDGER_TABLES, [(3, 6, 2, 5, 1, 1, 0, 0, 1, 1, "2025-07-15 12:00:00")]
    ),
    "reconcile_policy_billing": JobTestCase(
        LEDGER_TABLES,
        [
            ("Policy", 30, 1, -170, "True Mismatch"),
            ("Billing", 100, 2, -170, "True Mismatch"),
            ("Billing", 100, 3, -170, "Duplicate"),
        ],
        "source amount occurrence variance category",
    ),
    "net_zero_reversals": JobTestCase(LEDGER_TABLES, [(B, TERM, 0, 2, 8)]),
    "duplicate_billing_postings": JobTestCase(
        LEDGER_TABLES,
        [(A, 2, 3, "2025-01-02 00:00:00"), (A, 3, 3, "2025-01-09 00:00:00")],
        "policy_num copy_no copies time_stamp",
    ),
    "stream_billing_dedupe": JobTestCase(
        LEDGER_TABLES,
        [*[(100, "Renewal")] * 2, (8, None), (-8, None), (2, None)],
        "premium transaction_type",
    ),
    "stream_ledger_variance": JobTestCase(
        LEDGER_TABLES,
        [
            (A, TERM, 2, 3, 130, 300, -170),
            (C, TERM, 1, 0, 5, 0, 5),
            (D, TERM, 0, 1, 0, 2, -2),
        ],
    ),
    "policy_term_directory": JobTestCase(
        LEDGER_TABLES,
        [
            (A, TERM, RENEWED, True, False, True, True, False, "both"),
            (B, TERM, None, False, False, True, True, False, "billing"),
            (C, TERM, C, True, False, False, False, False, "policy"),
            (D, TERM, None, False, False, False, True, False, "billing"),
        ],
    ),
    "commission_transactions": JobTestCase(
        ACCOUNT_TABLES,
        [
            (1, "AV", "Gate Agency", "Renewal", "Monthly", 12, 120),
            (2, "AV", "Gate Agency", "New", "Monthly", 3, None),
        ],
        "entry_id state agency new_or_renewal pay_plan commission_amount amount_paid",
    ),
    "zero_balance_accounts": JobTestCase(
        ACCOUNT_TABLES,
        [(A, 1, "01/01/2025", "Later Name", "Monthly", "New", "Paid", 0, -6)],
    ),
    # Payments of 120 and a refund of 5 settle the oldest charge and 25 of the next, which is 90 days old.
    "receivables_aging": JobTestCase(RECEIVABLE_TABLES, [(1, 32, 0, 25, 0, 7)]),
    "accounts_with_latest_term": JobTestCase(
        ACCOUNT_TABLES,
        [(A, TERM, 2), (B, TERM, 2), (C, None, None)],
        "policy_num term_effective_date term_pay_plan",
    ),
    "orphan_row_audit": JobTestCase(
        ACCOUNT_TABLES,
        [
            ("transaction_term", 3, 1, 1),
            ("term_link", 3, 0, 0),
            ("entry_account", 11, 1, 1),
        ],
        where="child_rows > 0",
    ),
}
