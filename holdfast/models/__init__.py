"""Attrition-risk models: preprocessing, training, tuning, scoring and explanation."""
