"""pedalflow: enrich a bike-share trip feed with its station table on Spark.

Trip messages arrive on a topic as comma-separated lines. The library decodes
them into typed rows, joins each trip (or each micro-batch of trips) with the
static station listing by station code or by row position, conforms the result
to a registered Avro schema, and publishes it as CSV or framed Avro messages.
Around that core sit the batch loaders, data-quality checks, analytics, graph
and learning jobs a data team runs over the same feed.

Every transform is a DataFrame expression, so the same code serves batch
tables and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
