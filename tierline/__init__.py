"""tierline: incremental, layered retail analytics on Spark.

Landed transaction files are loaded once into a raw (bronze) layer, cleaned
and de-duplicated per increment into silver, and split into a star schema
(fact plus insert-only customer and product dimensions) in gold.  Every step
is a plain DataFrame function, so the same rules run as batch jobs, as
Structured Streaming micro-batches and as ad-hoc analytics over the tables.
"""

__version__ = "0.1.0"
