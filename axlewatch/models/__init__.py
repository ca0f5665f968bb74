"""Model training, storage, scoring and evaluation."""
