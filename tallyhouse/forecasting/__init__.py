"""Sales time series preparation, model training, forecasting and evaluation."""
