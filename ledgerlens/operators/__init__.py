"""DataFrame operators: cleaning, joins, reports, checks, approximations and models."""
