"""DataFrame operators: filters, grid indexing, joins, geometric aggregation and layer jobs."""
