"""Preparation of text corpora and embeddings for training language models."""
