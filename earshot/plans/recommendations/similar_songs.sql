SELECT song_id, rank, similar_song_id, shared_listeners, similarity
FROM song_neighbors
