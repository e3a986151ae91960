"""Operators for preparing language-model training text on Spark.

They find near-duplicate documents and repeated passages, fingerprint, score,
mix, shard and pack documents, and search embeddings.
"""
