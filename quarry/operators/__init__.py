"""Composable DataFrame operators: cleaning, profiling, joins, aggregation, windows, sets."""
