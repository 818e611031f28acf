"""Current and historical values of revised data, and the tables that track them."""
