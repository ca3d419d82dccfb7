"""Migrate trade data between systems and reconcile the results.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose these into
jobs that take a session and a directory of input tables.
"""

__version__ = "0.1.0"
