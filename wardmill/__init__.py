"""PySpark jobs for sensor feeds, hospital claims, epidemic time series and article corpora."""

from wardmill.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
