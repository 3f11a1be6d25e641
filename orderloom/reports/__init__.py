"""Business reports on revenue, profit, volume, returns, orders and baskets."""
