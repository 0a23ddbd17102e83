"""Writers of the date-partitioned warehouse tables."""
