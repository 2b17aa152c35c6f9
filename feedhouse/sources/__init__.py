"""Sources and sinks: vendor APIs, JSON pages, delimited files, drop folders and databases."""
