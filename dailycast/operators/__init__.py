"""DataFrame operators: cleaning, checks, joins, reports, splits and evaluation."""
