"""Relational operators of the import: typing, batching, judging, folding, notifying."""
