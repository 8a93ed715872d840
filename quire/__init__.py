"""quire: a publication-metadata warehouse built on Spark DataFrames.

The package turns landed work documents and citation-index rows into a keyed
star schema (entries, authors, organisations, entry types and their bridges),
checks it, serves faceted and full-text search over it, and compares, patches
and merges versions of its tables.  Every step is a DataFrame transformation,
so Catalyst plans it and the work spreads over the cluster.

Layout:
    functions/  Column expressions (keys, text cleaning, dates, cell text)
    sources/    readers and writers for landed data and table files
    plans/      the warehouse models and the layered store
    operators/  checks, search, text index and table comparison
    streaming/  incremental loads with Structured Streaming
    jobs.py     one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
