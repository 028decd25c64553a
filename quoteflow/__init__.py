"""quoteflow: point-in-time market analytics on Spark DataFrames.

The package turns landed vendor JSON documents and keyed raw deliveries into a
typed, point-in-time star schema: staged tables, a daily fact with every
enrichment joined as of its date, two marts, data-quality checks and ready-made
report queries.  Every operator is a lazy ``DataFrame -> DataFrame`` function;
``quoteflow.jobs`` binds them to a folder of input tables.
"""

__version__ = "0.1.0"
