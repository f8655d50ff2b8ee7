"""Models trained on posts for classification, clustering, recommendation and forecasting."""
