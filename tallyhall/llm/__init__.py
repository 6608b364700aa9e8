"""Text corpus preparation for language model training: filtering, deduplication, redaction, search and packing.

Nothing else in the library imports this subpackage. Operators select only the columns they need, so extra
columns can have any name. `queries` applies each operator to a directory of tables.
"""
