"""tagpulse: technology-trend analytics on Spark.

Turns landed article, story and repository-event feeds into typed tables, ranks tags, stories and
repositories, learns tag embeddings, groups and recommends tags, and archives a live story stream.
Everything is expressed with DataFrame, Spark SQL, MLlib and Structured Streaming operators.
"""

__version__ = "0.1.0"
