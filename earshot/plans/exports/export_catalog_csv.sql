SELECT nullif(song_id, '') AS song_id, nullif(title, '') AS title, nullif(artist, '') AS artist,
       nullif(genre, '') AS genre, nullif(mood, '') AS mood
FROM songs_metadata
