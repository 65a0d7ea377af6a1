"""Operators that turn a text corpus into language-model training data."""
