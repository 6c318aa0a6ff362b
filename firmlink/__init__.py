"""Import company lists into master data on Spark without creating duplicates."""
