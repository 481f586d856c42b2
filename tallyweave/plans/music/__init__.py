"""Build an artist collaboration graph from the shared track credits in crawled playlists."""
