"""Column-level building blocks: JSON checks, text rules, status rules, validation rules."""
