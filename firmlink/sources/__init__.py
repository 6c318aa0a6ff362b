"""Readers and writers: input tables, vendor CSV files, the warehouse and the JSON export."""
