"""tessera: Spark-native ingestion, data-quality, ledger and fleet-reporting jobs.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions that compose with ``DataFrame.transform``:

* ``tessera.sources``   readers (tables, delimited text, workbooks, archives, HTML)
* ``tessera.sinks``     writers (single-file exports, table replace/append)
* ``tessera.functions`` column expressions (text folding, dates, fuzzy scores)
* ``tessera.operators`` reusable relational steps (filters, joins, windows, checks)
* ``tessera.plans``     the end-to-end jobs built from those steps
* ``tessera.streaming`` Structured Streaming: event capture and landing-folder ingestion

Jobs named ``query_<name>(spark, root)`` read the tables of ``root`` (a folder of
``<table>.parquet`` datasets, or ``catalog:<database>``) and return a DataFrame.
"""

__version__ = "0.1.0"
