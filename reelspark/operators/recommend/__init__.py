"""Recommendations: training data, item similarity models, serving and evaluation, all scoped per content type."""
