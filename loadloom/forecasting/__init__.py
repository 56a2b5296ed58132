"""Training data, the boosted-tree load model, and model training, comparison and tuning jobs."""
