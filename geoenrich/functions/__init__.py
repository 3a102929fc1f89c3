"""Column expressions: geohash cells, coordinate parsing, distances and text normalisation."""
