"""Column expressions for money, timestamps and row-level transaction rules."""
