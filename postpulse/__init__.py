"""postpulse: a Spark-native warehouse for posts from online communities.

Landed listing responses and a keyed message log flow into three layers:
Bronze (every stored snapshot), Silver (one current row per post, with a
sentiment and topic tag) and Gold (hourly roll-ups per community). Every
stage is a DataFrame or Structured Streaming job; see README.md.
"""

__all__ = ["schemas", "session"]
