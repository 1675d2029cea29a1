"""Operators that clean, score, search and pack text for language-model training."""
