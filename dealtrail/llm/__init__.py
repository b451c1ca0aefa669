"""Operators for preparing language-model training data: clean, deduplicate, mix, pack and write text."""
