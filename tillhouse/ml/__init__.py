"""Data exploration, feature engineering, training, tracking, scoring and explainability for binary classifiers."""
