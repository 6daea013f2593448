"""Patient deterioration models: training data, fitting, scoring and evaluation."""
