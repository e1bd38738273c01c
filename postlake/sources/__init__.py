"""Sources and sinks: stored tables, search pages, staging CSV files, versioned tables."""
