"""Hourly electricity load, weather, daylight and holiday analytics on Spark."""

from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.session import build_session

__all__ = ["DEFAULT_PERIOD", "LOCAL_ZONE", "Period", "build_session"]
