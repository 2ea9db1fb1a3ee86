"""Feature engineering, random forests per fare class, price forecasting and model evaluation."""
