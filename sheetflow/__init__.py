"""sheetflow: harvest, decode, clean and integrate spreadsheet-published data on Spark.

Web pages that list workbook links, the HTTP responses a fetcher recorded, and
the workbooks themselves are all plain tables.  The jobs in ``sheetflow.plans``
turn them into typed, append-only price and revenue tables and the reports built
on them; the building blocks live in ``functions``, ``sources``, ``operators``,
``sinks`` and ``streaming``.
"""

__version__ = "0.1.0"
