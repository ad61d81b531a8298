"""DataFrame-to-DataFrame operators: cleaning, profiles, limits, associations and models."""
