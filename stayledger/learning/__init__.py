"""Machine learning models for listing prices, delisting, segmentation, revenue, forecasting and relisting detection."""
