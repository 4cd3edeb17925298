"""Transform raw exports into the nine curated tables used by all analyses."""
