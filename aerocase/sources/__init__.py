"""Sources and sinks: feed layouts, scans of exports and stored tables, writes."""
