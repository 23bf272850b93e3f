"""Preparing text corpora for language-model training: de-duplication, scoring, mixing, sharding, tokenizing."""
