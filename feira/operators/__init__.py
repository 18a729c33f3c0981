"""Reusable DataFrame operators: dedupe, time-series shaping, aggregations, joins, checks, profiles."""
