"""Model steps: station split, feature scaling, boosted trees, scores."""
