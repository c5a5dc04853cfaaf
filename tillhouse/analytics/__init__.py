"""Analytics on loaded sales: revenue, clients, baskets, audiences and sketches."""
