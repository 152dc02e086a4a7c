"""Jobs that compose operators and write to the table store."""
