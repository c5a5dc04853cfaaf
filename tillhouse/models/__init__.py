"""Models trained on sales data. Forecasting models train only on data before their cutoff date."""
