"""Operators that prepare text, web pages, vectors and conversations as training data for language models."""
