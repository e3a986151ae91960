"""DataFrame -> DataFrame operators: cleaning, joins, reports, audits."""
