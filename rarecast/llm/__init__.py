"""Corpus operators for language-model training data: filter, deduplicate, extract, mix."""
