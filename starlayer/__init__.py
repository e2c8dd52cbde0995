"""starlayer: a Spark-native warehouse for football league data.

It turns the raw delimited inputs of a league (clubs, season standings,
match results and club crests) into bronze, silver and gold layers and a
published star schema, and runs league analytics over them. Every job is
expressed with the DataFrame API so that Catalyst and the cluster decide the
physical plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
