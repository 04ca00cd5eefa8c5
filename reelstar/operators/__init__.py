"""Domain-agnostic DataFrame operators for keys, joins, history, profiling and graphs."""
