"""Date-based splitting, preprocessing fitted on training data only, estimators and model bundle persistence."""
