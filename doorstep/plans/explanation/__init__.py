"""Model explainability: coefficients, feature importances and SHAP values."""
