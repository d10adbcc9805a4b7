"""Composed results and jobs over a folder of input tables."""
