"""Machine learning models for pricing, cancellation risk, customer segmentation and revenue forecasting."""
