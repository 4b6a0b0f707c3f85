"""Models trained on the catalog, questions and votes. Each model is saved for reuse."""
