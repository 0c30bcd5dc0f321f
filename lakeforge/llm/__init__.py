"""Preparing text corpora for language-model training: language identification, toxicity,
near-duplicate detection, token files, packing, search and link-based site trust."""
