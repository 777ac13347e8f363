"""Analytical queries on areas, hosts, listings and prices."""
