"""Operators for preparing text corpora: tokens, near copies, mixtures and filters."""
