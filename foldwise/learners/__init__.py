"""Classifiers that support fitting, saving and per-member cross-validation."""
