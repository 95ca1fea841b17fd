"""Link analysis, search preparation and training corpora from wiki dumps, on Apache Spark."""

from linkloom.session import build_session
from linkloom.sources.wiki import Wiki

__all__ = ["Wiki", "build_session"]
__version__ = "0.2.0"
