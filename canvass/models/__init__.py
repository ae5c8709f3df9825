"""Fitting, tuning, storing, applying and explaining boosted-tree models."""
