"""Operators for preparing language-model training text: filtering, deduplication, mixing and scoring."""
