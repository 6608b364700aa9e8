"""Models trained on ledger data for capacity planning and audit prioritisation."""
