"""DataFrame operators: pairs, groupings, vectors, spanning forests, merging and trees."""
