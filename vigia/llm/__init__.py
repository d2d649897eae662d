"""Operators for preparing text, vector and web-page tables as training data."""
