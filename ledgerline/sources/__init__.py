"""Sources and sinks: typed tables, transaction CSV files, landing-line tables
and the deterministic sample generator."""
