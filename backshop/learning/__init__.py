"""Models trained on orders and products. Each job reports holdout metrics alongside baselines."""
