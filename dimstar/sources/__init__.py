"""Declared schemas of the raw feeds, readers, and the warehouse writer."""

from dimstar.sources.feeds import FEED_SCHEMAS, read_feed, Feeds
from dimstar.sources.warehouse import Warehouse

__all__ = ["FEED_SCHEMAS", "Feeds", "Warehouse", "read_feed"]
