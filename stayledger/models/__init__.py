"""Warehouse models, from keyed bronze rows to the marts. Each model takes DataFrames and returns a DataFrame."""
