"""DataFrame operators: cleaning, KPIs, reports and trip analytics."""
