"""A Spark sales warehouse that builds a validated star schema and reports from CRM and ERP files."""

from tierwright.feeds import FEEDS, Feed
from tierwright.plans.gold import Star
from tierwright.plans.warehouse import Warehouse
from tierwright.session import build_session

__all__ = ["FEEDS", "Feed", "Star", "Warehouse", "build_session"]
