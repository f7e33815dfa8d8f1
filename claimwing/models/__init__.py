"""Training, persistence, scoring and explainability for the long-delay classifiers."""
