"""DataFrame-to-DataFrame operators: credits, aggregates, rankings, sets, graphs and sketches."""
