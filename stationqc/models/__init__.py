"""Fitted models and iterative algorithms: regression, classification, clustering and station grouping."""
