"""Structured Streaming over landed premium files, with the same result as batch cleaning.

``start_feed_cleaning_stream`` loads each micro-batch with batch operators into a
ledger of seen ids. ``landing`` delivers a feed table as files and streams it.
"""

from paymart.streaming.feed_stream import FEED_SCHEMA, start_feed_cleaning_stream

__all__ = ["FEED_SCHEMA", "start_feed_cleaning_stream"]
