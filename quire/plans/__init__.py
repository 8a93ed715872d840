"""The warehouse: landing, staging, models, target tables and the layered store."""
