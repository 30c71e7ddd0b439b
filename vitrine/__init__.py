"""vitrine: Spark jobs that turn an online store's raw exports into a typed star schema and sales reports.

The package is organised by role:

* ``vitrine.functions``  -- column expressions (parsing, labels, formatting, item JSON).
* ``vitrine.operators``  -- DataFrame -> DataFrame steps (dimensions, fact, dedup, checks, reports).
* ``vitrine.sources``    -- readers and writers (raw exports, staging CSV, workbooks, warehouse).
* ``vitrine.plans``      -- end-to-end jobs that chain the steps and read tables from a folder.
* ``vitrine.streaming``  -- Structured Streaming ingest of export files as they arrive.
"""

__version__ = "0.1.0"
