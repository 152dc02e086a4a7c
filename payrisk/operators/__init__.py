"""DataFrame-to-DataFrame operators: rules, scoring, reports, checks."""
