"""Domain-independent DataFrame operators: ranking, joins, search and clustering."""
