"""The star schema: table builders, loads, merges, joins, reports and audits."""
