"""Life expectancy by district, gender and birth year, and its relation to the development index."""
