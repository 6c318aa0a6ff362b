"""Jobs that maintain a warehouse: full build, incremental load and export."""
