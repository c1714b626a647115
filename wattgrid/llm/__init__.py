"""Operators that prepare document and chat collections for training language models."""
