"""The bronze, silver and gold layers and the daily run that chains them."""
