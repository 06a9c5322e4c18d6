"""Operators that prepare text for language-model training: tokens, filters, duplicates, archives."""
