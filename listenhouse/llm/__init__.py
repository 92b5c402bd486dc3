"""Corpus preparation for language-model training: filters, joins, packing and scoring."""
