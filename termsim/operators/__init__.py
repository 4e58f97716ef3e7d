"""DataFrame operators: counts, weights, similarity, reports, landing, sketches and models."""
