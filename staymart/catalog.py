"""Registry of queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staymart.identity import queries as identity
from staymart.learning import queries as learning
from staymart.model import RESERVATION
from staymart.plans import queries as plans
from staymart.quality import queries as quality
from staymart.reports import queries as reports
from staymart.streaming import activity, current, landing
from staymart.streaming import queries as streaming
from staymart.streaming.replay import FeedJob
from staymart.updates import queries as updates

# All public functions in the ``queries`` modules. Each takes a Spark session and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, updates, quality, reports, streaming, identity, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs that consume the booking change feed, keyed by target table.
FEED_JOBS: dict[str, FeedJob] = {
    landing.LANDED_MESSAGES.name: landing.land_messages,
    landing.RESOLVED_MESSAGES.name: landing.resolve_messages,
    RESERVATION.name: current.track_warehouse,
    current.CURRENT_BOOKINGS.name: current.track_bookings,
    current.LIVE_CUSTOMERS.name: current.track_customers,
    current.ROOMS_ON_BOOKS.name: current.track_rooms_on_books,
    activity.HOURLY_ACTIVITY.name: activity.count_hourly_activity,
    activity.QUICK_CANCELLATIONS.name: activity.pair_quick_cancellations,
    activity.GUEST_SESSIONS.name: activity.track_sessions,
}
