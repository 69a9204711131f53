"""Warehouse operators: extracts, validation, dimensions, facts and payment evidence."""
