"""Currency conversion of orders and revenue at point-in-time exchange rates."""
