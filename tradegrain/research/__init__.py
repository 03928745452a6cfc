"""Orderflow, market and trader analyses built on the flagged trades."""
