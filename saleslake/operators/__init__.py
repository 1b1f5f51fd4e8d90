"""DataFrame-to-DataFrame operators: events, windows, reports, audits, estimates, joins."""
