"""Training, tuning, scoring and evaluation of per-symbol and pooled models."""
