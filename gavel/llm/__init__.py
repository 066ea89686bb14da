"""Preparation of text corpora for language-model training: de-duplication, scoring, search, encoding."""
