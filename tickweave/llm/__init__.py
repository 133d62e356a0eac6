"""Corpus operations for preparing language-model training text."""
