"""DataFrame transformations that are robust to heavily skewed keys.

Operators that compare two tables prefix their columns with ``source_`` and ``target_``.
"""
