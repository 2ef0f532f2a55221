"""Machine learning for routing, scoring, forecasting and clustering."""
