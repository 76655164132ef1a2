"""desklake: P&L and risk-exposure jobs for a commodity trading desk, written as Spark DataFrame operators.

The package is a set of pure ``DataFrame -> DataFrame`` operators (``operators``), column expressions
(``functions``), readers for the raw feeds (``sources``), end-to-end jobs that compose them over stored
tables (``plans``) and incremental jobs on Structured Streaming (``streaming``).
"""

__version__ = "0.1.0"
