"""Jobs that combine sources, operators and sinks: loads, refreshes and the SQL layer."""
