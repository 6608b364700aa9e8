"""Constants for the wallet domain."""

# Transaction types.
TOPUP = "TOPUP"
PURCHASE = "PURCHASE"
REFUND = "REFUND"
TRANSFER = "TRANSFER"
ADJUSTMENT = "ADJUSTMENT"
TRANSACTION_TYPES = (TOPUP, PURCHASE, REFUND, TRANSFER, ADJUSTMENT)

# Transaction directions, relative to the wallet.
CREDIT = "CREDIT"
DEBIT = "DEBIT"
DIRECTIONS = (CREDIT, DEBIT)

# Validation statuses, in order of precedence.
MALFORMED = "MALFORMED"
DUP_TXN = "DUP_TXN"
NEG_AMOUNT = "NEG_AMOUNT"
ORPHANED_TXN = "ORPHANED_TXN"
CLEAN = "CLEAN"

# Reconciliation statuses for the legs of a transfer.
BALANCED = "BALANCED"
DISCREPANCY = "DISCREPANCY"
MISSING_CREDIT_SIDE = "MISSING_CREDIT_SIDE"
MISSING_DEBIT_SIDE = "MISSING_DEBIT_SIDE"
EXTRA_LEGS = "EXTRA_LEGS"

# Verdicts of a manual account audit.
ABUSE = "ABUSE"
CLEARED = "CLEARED"

# Transaction ids used by test traffic. No row with one of these ids may reach the ledger.
BLOCKED_IDS = ("BLOCKED",)

# Event columns other than the id. Rows that share an id and match on all of these are the same event.
EVENT_FACTS = (
    "account_id",
    "customer_id",
    "transaction_type",
    "amount",
    "direction",
    "reference_transaction_id",
    "transfer_id",
    "transaction_at",
)

# The JSON key of each typed column; the audit keys appear on adjustments only.
EVENT_KEYS = {
    "transaction_id": "event_id",
    "account_id": "account_id",
    "customer_id": "customer_id",
    "transaction_type": "txn_type",
    "amount": "amount",
    "direction": "direction",
    "reference_transaction_id": "ref_txn_id",
    "transfer_id": "transfer_id",
    "transaction_at": "event_time",
}
AUDIT_KEYS = {"admin_id": "admin_id", "audit_reason": "audit_reason"}
