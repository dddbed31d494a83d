"""Tables loaded incrementally from the live feed, one batch per receipt day."""
