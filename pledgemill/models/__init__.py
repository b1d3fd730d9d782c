"""Success prediction: features, splits, classifiers and their evaluation."""
