"""Jobs that maintain the three layers: bronze change log, silver state and gold aggregates."""
