"""Fit, save and apply the regression, classification and rating models."""
