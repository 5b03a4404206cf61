"""Models that predict missing measurements. Each is trained on Spark and evaluated on held-out rows."""
