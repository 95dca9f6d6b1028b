"""Preparing text corpora for language-model training: deduplication,
decontamination, classification, scoring, tokenising and sharding."""
