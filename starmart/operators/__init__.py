"""Generic DataFrame operators: cleaning, profiling, quality checks, joins."""
