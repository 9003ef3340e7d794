"""Preparation of text corpora for training language models: filtering, deduplication,
decontamination, redaction, tokenising, sharding and web archive derivatives."""
