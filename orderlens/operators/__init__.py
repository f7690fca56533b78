"""Operators built from DataFrame transformations: ranking, integrity checks, graphs,
sketches and profiles."""
