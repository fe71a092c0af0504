"""rookline: a PySpark batch and streaming pipeline for titled-player crawl data.

The package turns raw crawl responses and landed JSON documents into a clean
one-row-per-player table (silver) and a one-row-per-country summary (gold),
and answers the surrounding analytical and data-quality questions with
DataFrame jobs that scale with the input.

Layout:

- ``schemas``     declared schemas, column lists and the title catalog
- ``functions``   Column -> Column helpers (country codes, UTC dates, JSON)
- ``operators``   reusable DataFrame -> DataFrame operators (pick-one, top-k,
                  exact quantiles, approximate distinct counts, previous row)
- ``sources``     table, JSON and Parquet readers/writers and the SQL catalog
- ``ingest``      landing raw responses and fetching documents on executors
- ``plans``       the jobs: silver, gold, and the analytical reports
- ``streaming``   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
