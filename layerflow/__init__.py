"""layerflow: layered ingest, curation, quality and summary jobs on Spark.

A paged directory source is landed into a raw JSON layer above a saved key
mark, curated into a partitioned typed table, validated by a declarative
quality suite and summarised.  Every step is a DataFrame operator that takes
its keys, schema, partition columns and paths as arguments; the brewery
directory is one configuration of them (see ``layerflow.records``).
"""

__version__ = "0.1.0"
