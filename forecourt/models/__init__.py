"""Models trained on market data: prices, body styles, segments, supply and anomalies."""
