"""DataFrame-to-DataFrame steps on users, follow edges, ratings and lists."""
