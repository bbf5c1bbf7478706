"""Preparing text for language-model training: cleaning, de-duplication, counting, mixing."""
