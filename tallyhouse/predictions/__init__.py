"""Models trained on order data. Forecasting models train only on data up to a cutoff and are evaluated on later data."""
