"""Composite jobs: site features, training and scoring tables, the model, metrics and SHAP."""
