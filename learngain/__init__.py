"""Pre- and post-training assessment analytics on Apache Spark."""

from learngain.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
