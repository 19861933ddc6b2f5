"""Trained models that replace the hand-curated word lists."""
