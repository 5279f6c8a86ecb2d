"""Client behaviour features and the models built on them."""
