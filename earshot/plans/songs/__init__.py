"""Song charts and audience metrics by song, artist, genre and mood."""
