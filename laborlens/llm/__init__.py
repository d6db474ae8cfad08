"""Operators that prepare text corpora and chat data for training language models."""
