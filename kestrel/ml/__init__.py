"""Regression on MLlib: feature assembly, scaling, fitting, tuning and metrics."""
