"""carewatch: programme-monitoring analytics for a maternal and nurse health-messaging service.

Person-level events (registrations, subscriptions, opt-outs, service ratings and helpdesk
messages) become daily series per org unit; the series are merged into a fact store with an
audit log and rolled up a geographic tree into target, funnel, cohort and satisfaction reports.
Every job is a composition of Spark DataFrame operations.
"""

from carewatch.config import Params

__all__ = ["Params"]
