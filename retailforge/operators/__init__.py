"""DataFrame operators: keys, constraints, stamps, change feeds, graphs and sketches."""
