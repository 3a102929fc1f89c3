"""DataFrame-to-DataFrame operators: cleaning, geocoding, spatial keys, aggregates and checks."""
