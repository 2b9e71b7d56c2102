"""Load, model and analyse the daily readings of a weather-station network with Apache Spark."""

from skyledger.rules import DEFAULT_RULES, WARNING_RULES, Rule
from skyledger.session import build_session
from skyledger.sinks.lake import Lake

__all__ = ["DEFAULT_RULES", "WARNING_RULES", "Lake", "Rule", "build_session"]
__version__ = "0.1.0"
