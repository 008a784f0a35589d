"""The gold layer: the star schema and the data marts that dashboards read."""
