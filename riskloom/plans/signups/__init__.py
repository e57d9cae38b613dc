"""Signup fraud: request validation, features, model training and scoring."""
