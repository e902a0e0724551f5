"""Scatter plots and trend curves for datasets of paired (x, y) observations."""
