"""Operators that prepare training data for language models. Nothing else in Matinee depends on them."""
