"""Classifiers trained on rule-based labels to measure how well basic trade features explain them."""
