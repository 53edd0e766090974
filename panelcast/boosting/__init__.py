"""Gradient-boosted regression trees (Friedman, 2001), trained as a series of short Spark jobs on persisted residuals.

``estimator`` is the entry point. MLlib's GBT implementation lacks warm starts, leaf-count limits and early stopping
with patience. It also runs one job per level of every tree, which does not scale to thousands of trees.
"""
