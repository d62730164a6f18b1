"""DataFrame operators: profile resolution, matching, ordering, reports."""
