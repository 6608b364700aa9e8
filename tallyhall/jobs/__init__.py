"""Batch jobs that keep warehouse tables up to date. Each is safe to rerun after an interruption."""
