"""Football match results, data quality checks and league standings."""
