"""rosterlens: user-directory search and profile resolution on Spark.

Accounts, tenant (portal) memberships and entity-attribute-value profile
rows are resolved, searched with wildcard patterns, filtered by tenant and
status, and returned as sorted pages with a total count.  Every operation
is a DataFrame-to-DataFrame function built from built-in Spark expressions.
"""

from rosterlens.sources.tables import Directory, load_directory

__all__ = ["Directory", "load_directory"]
