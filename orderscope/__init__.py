"""Marketplace analytics on Apache Spark."""

from orderscope.marketplace import Marketplace
from orderscope.session import build_session

__all__ = ["Marketplace", "build_session"]
