"""Operators that prepare text corpora and dialogues for language-model training."""
