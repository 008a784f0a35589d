"""Silver layer: cleaned data with one current row per order, order line, customer and product."""
