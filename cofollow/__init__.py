"""Who-to-follow recommendations for a live-streaming social graph, built on Spark.

The package keeps a follow graph current from a topic of follow and unfollow
records, folds daily activity and level logs into a users table, decides from
recent broadcast ratings who may be recommended, ranks candidates for every
active host by the number of active fans the two share, and publishes the
ranked lists to files and a key-value store.

Layout:

- ``functions``: column expressions (JSON fields, strict dates, calendars).
- ``sources``: readers of the raw logs and the topic, each with its rejects.
- ``operators``: DataFrame-to-DataFrame steps on users, edges and ratings.
- ``streaming``: the Structured Streaming job that maintains the edges.
- ``plans``: the end-to-end jobs, one function per job over a warehouse folder.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
