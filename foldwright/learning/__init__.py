"""Classifiers, plus cross-validation, tuning and stacking that fit many models in parallel."""
