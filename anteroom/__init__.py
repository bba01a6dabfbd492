"""Moderation of user-submitted content on Spark: states, queues, decisions and version histories."""

from anteroom.content_types import ContentTypes
from anteroom.sources.outputs import Output
from anteroom.sources.site import Site

__all__ = ["ContentTypes", "Output", "Site"]
