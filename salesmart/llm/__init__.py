"""Preparation of language-model training data: cleaning, near duplicates, mixing and scoring."""
