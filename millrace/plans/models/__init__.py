"""Statistical models: forecasting, propensity scoring and revenue response to spend."""
