"""Graph analysis of songs, artists and listeners based on play transitions and co-occurrence."""
