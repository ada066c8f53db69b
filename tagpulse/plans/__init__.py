"""Runnable jobs over a folder of landed feed tables (``<root>/<table>.parquet``).

Each job takes a session and the folder, and returns its result as a DataFrame. Jobs that store
datasets write them to a fresh folder below ``spark.checkpoint.dir`` unless given an output folder.
"""
