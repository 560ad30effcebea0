"""docgov: governed document extraction on Apache Spark.

The library ingests landed files, turns parser output into text, extracts typed
fields from model responses, scores prompt versions, gates releases, applies
column masks and row filters, and reports on quality, parsing and data access.
Every operator takes and returns Spark DataFrames; jobs in ``docgov.plans`` and
``docgov.streaming`` read tables from a root folder and run the operators.
"""

__version__ = "0.1.1"
