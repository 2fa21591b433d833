"""Training and inference for forecasting models."""
