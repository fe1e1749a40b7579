"""finlake: company filings, reported financial facts and share prices on Spark.

The package decodes downloaded filing indexes, financial-fact documents, price charts
and company lists into typed tables, keeps those tables current with incremental loads
and keyed upserts, and answers analytical questions over them. Every transformation is a
DataFrame expression that runs across all companies at once.

Layout:

* ``functions``  -- Column -> Column expressions (dates, ids, URLs, HTML cells).
* ``sources``    -- decoders for raw payload tables and scans of stored tables.
* ``operators``  -- DataFrame -> DataFrame analytics, joins, windows, upserts.
* ``plans``      -- multi-step load jobs that read and write a :class:`~finlake.lake.Lake`.
* ``streaming``  -- Structured Streaming versions of the upserts and feed monitors.
* ``jobs``       -- ready-to-run entry points taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
