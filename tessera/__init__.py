"""tessera: a Spark-native medallion pipeline for a paged museum-collection API.

Paged JSON responses become an archived snapshot, an append-only all-string
bronze table whose schema grows with the data, a typed and deduplicated silver
table, gold summaries and data-quality reports. Every step is a DataFrame
transformation, so Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
