"""Distributed operators: checks, search, text index and table comparison."""
