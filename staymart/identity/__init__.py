"""Entity resolution using shared contact details, fuzzy name matching and probabilistic record linkage."""
