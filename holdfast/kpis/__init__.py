"""Reporting metrics along two time dimensions: sales period and snapshot date."""
