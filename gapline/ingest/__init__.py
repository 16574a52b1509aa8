"""Transformations from raw vendor data to typed table rows."""
