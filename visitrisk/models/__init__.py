"""Random forest training, tuning, explainability and model bundling."""
