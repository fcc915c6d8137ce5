"""Preparation of text, vectors and links for training language models."""
