"""DataFrame → DataFrame operators: cleaners, the star schema, rollups, reports and checks."""
