"""Property sales: full loads, monthly incremental updates, price reports and a price model."""
