"""Wide-format sheets of modelled infection rates, released weekly."""
