"""Writers for the landing zone, the history table and the warehouse tables."""
