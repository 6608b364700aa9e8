"""Ledger business logic, implemented as DataFrame transformations."""
