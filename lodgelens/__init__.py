"""Analytics for short-stay rental markets on Apache Spark."""

from lodgelens.errors import MissingInputError
from lodgelens.session import build_session
from lodgelens.sources.workspace import Workspace

__all__ = ["MissingInputError", "Workspace", "build_session"]
