"""dealmeter: won-deal to usage-billing data jobs on Spark.

The package turns CRM opportunities that become won into usage-billing
records: it detects won transitions, joins their orders to consumption
rates, derives volume-price tiers, prepares customer, price-point and
subscription commands, and reconciles created subscriptions with contracts.
Every step is a DataFrame -> DataFrame function, so whole tables or streams
are processed at once and Catalyst plans the work.
"""

__version__ = "0.1.0"
