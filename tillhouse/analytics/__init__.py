"""Reports on sales, customers, baskets and web traffic."""
