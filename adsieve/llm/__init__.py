"""Operators for preparing training text at scale.

Near-duplicate groups, vector search, document fingerprints, tokenization,
licence scans, toxicity scores, host reputation, language-model scores,
personal-data redaction and sequence packing.  Nothing else in the library
imports this package.
"""
