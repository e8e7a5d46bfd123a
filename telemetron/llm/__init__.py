"""Preparation of language-model training text: filtering, de-duplication, scoring, packing and formatting."""
