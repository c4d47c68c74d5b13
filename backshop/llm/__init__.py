"""Preparing text corpora for training language models. No other part of the library depends on this package."""
