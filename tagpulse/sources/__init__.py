"""Scans of landed feeds and the stored datasets, the SQL catalog and the dataset writers."""
