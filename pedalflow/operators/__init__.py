"""DataFrame operators: decoding, numbering, joins, checks, aggregates."""
