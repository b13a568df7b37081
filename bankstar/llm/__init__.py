"""Preparation of language-model training data: filtering, deduplication, mixing,
scoring and output of text corpora, and nearest-neighbour search over embeddings."""
