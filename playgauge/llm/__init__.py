"""Prepare a text corpus for language-model training: filtering, deduplication, tokenization, packing and search."""
