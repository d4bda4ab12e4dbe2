"""Models trained on lake data: cart conversion, user retention, recommendations, segmentation and demand forecasts."""
