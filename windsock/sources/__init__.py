"""Sources and sinks: input files, stored tables, topics, the catalog and relational databases."""
