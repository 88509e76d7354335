"""Planning analytics on tote history, the stock feed and master data: affinities, estimates and forecasts."""
