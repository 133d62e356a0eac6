"""DataFrame operators: decoding, windows, joins, arrival-order analysis and table jobs."""
