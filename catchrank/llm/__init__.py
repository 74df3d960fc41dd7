"""Operators that prepare text, vectors and web archives for training language models."""
