"""Song recommendations based on popularity, song similarity, or sampling weighted by stated preferences."""
