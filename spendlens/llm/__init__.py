"""Operators that prepare text and embeddings for language-model training:
near-duplicate removal, fingerprints, scoring, filtering, packing and
tokenization, each over whole tables."""
