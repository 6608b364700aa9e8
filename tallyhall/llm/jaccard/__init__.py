"""Exact Jaccard similarity join on word shingles: `join` builds tiles, and `tiles` searches each with a `count_tree`."""
