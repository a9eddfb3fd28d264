"""Order analytics for online shops on Apache Spark."""

from tillmark.session import build_session
from tillmark.sources.shop import Shop

__all__ = ["Shop", "build_session"]
