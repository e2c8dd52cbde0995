"""League plans: the warehouse layers and the analytics built on them."""
