"""Masked pseudo-likelihood document scoring: the `vocabulary`, a context-window `network`, and `scoring` on Spark."""
