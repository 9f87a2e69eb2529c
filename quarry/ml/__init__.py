"""Distributed machine learning helpers: splits, encoders, oversampling, models, evaluation."""
